"""Encoding and decoding with SentencePiece models, through the ``tokenizers`` library."""
