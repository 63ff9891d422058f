"""Entry point for ``python -m creditmart`` and for spark-submit."""

import sys

from creditmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
