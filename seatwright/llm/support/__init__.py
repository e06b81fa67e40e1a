"""Shared utilities for corpus operators: array-backed texts, hashing and a compressed shuffle."""
