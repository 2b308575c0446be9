"""CLI entry point. Run with ``python -m clickloom``, or pass this file to ``spark-submit``."""

import sys

from clickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
