"""CLI entry point for ``python -m pricehorizon`` and spark-submit."""

import sys

from pricehorizon.cli import main

if __name__ == "__main__":
    sys.exit(main())
