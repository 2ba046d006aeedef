"""Entry point for ``python -m fare_engine`` and for spark-submit."""

import sys

from fare_engine.cli.main import main

sys.exit(main())
