"""CLI entry point for ``python -m forgemart`` and ``spark-submit``."""

import sys

from forgemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
