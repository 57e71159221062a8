"""Entry point for ``spark-submit`` and ``python -m zoneflow``."""

import sys

from zoneflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
