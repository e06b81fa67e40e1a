"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998)."""
