"""Counting, seat allocation and ballot intake for mixed-member proportional elections."""

from seatwright.rules import Rules
from seatwright.sources.store import Store

__all__ = ["Rules", "Store"]
