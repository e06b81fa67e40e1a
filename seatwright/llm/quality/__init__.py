"""Text quality filtering with interpretable rules or a linear classifier."""
