"""Entry point for ``python -m wattsieve`` and ``spark-submit wattsieve/__main__.py``."""

import sys

from wattsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
