"""Report job entry point for ``python -m tillmark`` and ``spark-submit tillmark/__main__.py``."""

import sys

from tillmark.jobs.cli import main

if __name__ == "__main__":
    sys.exit(main())
