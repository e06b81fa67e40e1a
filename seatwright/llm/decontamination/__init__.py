"""Detect benchmark contamination in a training corpus."""
