"""Entry point for ``python -m rostermark`` and ``spark-submit``."""

import sys

from rostermark.cli import main

if __name__ == "__main__":
    sys.exit(main())
