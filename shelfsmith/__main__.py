"""CLI entry point for ``python -m shelfsmith`` and ``spark-submit``."""

from shelfsmith.cli import main

if __name__ == "__main__":
    main()
