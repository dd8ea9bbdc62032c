"""CLI entry point for ``python -m staranise`` and ``spark-submit staranise/__main__.py``."""

import sys

from staranise.cli import main

if __name__ == "__main__":
    sys.exit(main())
