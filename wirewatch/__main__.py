"""CLI entry point for ``python -m wirewatch`` and ``spark-submit``."""

from wirewatch.cli import main

if __name__ == "__main__":
    main()
