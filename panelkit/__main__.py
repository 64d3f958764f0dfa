"""CLI entry point for ``python -m panelkit`` and ``spark-submit``."""

import sys

from panelkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
