"""Detect licence notices and SPDX tags, and score how permissively each text is licensed."""
