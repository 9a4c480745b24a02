"""CLI entry point for ``python -m metrolens`` and ``spark-submit``."""

from metrolens.cli import main

main()
