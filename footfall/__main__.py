"""Entry point for running the CLI with ``python -m footfall`` or ``spark-submit``."""

import sys

from footfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
