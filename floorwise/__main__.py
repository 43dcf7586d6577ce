"""Entry point for `python -m floorwise` and spark-submit."""

import sys

from floorwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
