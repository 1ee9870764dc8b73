"""CLI entry point for ``python -m tenderloom`` and ``spark-submit``."""

from tenderloom.cli import main

if __name__ == "__main__":
    main()
