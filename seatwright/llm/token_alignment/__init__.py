"""Byte-level token alignment, for transferring scores from one tokenizer to another."""
