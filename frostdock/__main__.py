"""CLI entry point for ``python -m frostdock`` and ``spark-submit frostdock/__main__.py``."""

import sys

from frostdock.cli import main

if __name__ == "__main__":
    sys.exit(main())
