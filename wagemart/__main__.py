"""CLI entry point. Run with `python -m wagemart` or pass this file to spark-submit."""

import sys

from wagemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
