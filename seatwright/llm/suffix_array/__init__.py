"""Substring deduplication: remove long repeated byte strings using a distributed suffix array."""
