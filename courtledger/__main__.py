"""CLI entry point for ``python -m courtledger`` and ``spark-submit``."""

from courtledger.cli import main

main()
