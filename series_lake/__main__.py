"""Run with ``python -m series_lake``, or pass this file to ``spark-submit``."""

import sys

from series_lake.cli import main

sys.exit(main())
