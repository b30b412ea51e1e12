"""CLI entry point for ``python -m clicktrail`` and ``spark-submit``."""

from clicktrail.cli import main

if __name__ == "__main__":
    main()
