"""CLI entry point for ``python -m isotach`` and ``spark-submit``."""

import sys

from isotach.cli import main

if __name__ == "__main__":
    sys.exit(main())
