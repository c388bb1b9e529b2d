"""CLI entry point for ``python -m formulary`` and ``spark-submit``."""

import sys

from formulary.cli import main

if __name__ == "__main__":
    sys.exit(main())
