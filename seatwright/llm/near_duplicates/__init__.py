"""Near-duplicate detection using Order MinHash (Marçais et al., 2019), verified by alignment."""
