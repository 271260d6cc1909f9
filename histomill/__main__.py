"""CLI entry point for ``python -m histomill`` and ``spark-submit histomill/__main__.py``."""

from histomill.cli import main

if __name__ == "__main__":
    main()
