"""Entry point for ``python -m deskmart`` and for spark-submit."""

import sys

from deskmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
