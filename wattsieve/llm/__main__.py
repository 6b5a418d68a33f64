"""Entry point for ``python -m wattsieve.llm`` and ``spark-submit wattsieve/llm/__main__.py``."""

import sys

from wattsieve.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
