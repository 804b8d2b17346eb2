"""Entry point for ``python -m shelfmill`` and ``spark-submit``."""

import sys

from shelfmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
