"""Readers and writers for the table store, input files and table dumps."""
