"""CLI entry point. Run ``python -m skyvet`` or pass this file to ``spark-submit``."""

import sys

from skyvet.cli import main

if __name__ == "__main__":
    sys.exit(main())
