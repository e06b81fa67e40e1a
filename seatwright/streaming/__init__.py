"""Structured Streaming jobs for polling day: running counts, ballot intake and check-ins."""
