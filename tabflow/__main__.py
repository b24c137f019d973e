"""Entry point for ``python -m tabflow`` and ``spark-submit``."""

import sys

from tabflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
