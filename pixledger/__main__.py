"""CLI entry point for ``python -m pixledger`` and ``spark-submit``."""

import sys

from pixledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
