"""CLI entry point for ``python -m citeweave`` and ``spark-submit citeweave/__main__.py``."""

from citeweave.cli import main

if __name__ == "__main__":
    main()
