"""CLI entry point for ``python -m seatwright`` and ``spark-submit``."""

from seatwright.cli import main

if __name__ == "__main__":
    main()
