"""CLI entry point for ``python -m starcart`` and ``spark-submit starcart/__main__.py``."""

import sys

from starcart.cli import main

if __name__ == "__main__":
    sys.exit(main())
