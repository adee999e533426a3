"""CLI entry point for `python -m cohortcast` and `spark-submit`."""

import sys

from cohortcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
