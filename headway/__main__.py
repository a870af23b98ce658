"""CLI entry point for ``python -m headway`` and ``spark-submit``."""

from headway.cli import main

main()
