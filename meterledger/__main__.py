"""Entry point for ``python -m meterledger`` and for ``spark-submit``."""

import sys

from meterledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
