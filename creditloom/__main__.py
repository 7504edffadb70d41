"""CLI entry point: ``python -m creditloom --help``."""

from creditloom.cli import main

main()
