"""CLI entry point for ``python -m lawloom`` and ``spark-submit lawloom/__main__.py``."""

from lawloom.cli import main

if __name__ == "__main__":
    main()
