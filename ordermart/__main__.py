"""CLI entry point for ``python -m ordermart`` and ``spark-submit``."""

import sys

from ordermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
