"""Entry point for ``python -m moorline`` and ``spark-submit``."""

import sys

from moorline.cli import main

if __name__ == "__main__":
    sys.exit(main())
