"""Run a job with ``python -m wearcast``, or by passing this file to ``spark-submit``."""

import sys

from wearcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
