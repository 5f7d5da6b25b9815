"""CLI entry point: ``python -m meterlake --help``."""

from meterlake.cli import main

if __name__ == "__main__":
    main()
