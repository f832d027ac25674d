"""Entry point for `python -m fleetpulse` and for spark-submit."""

import sys

from fleetpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
