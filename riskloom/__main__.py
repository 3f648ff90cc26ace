"""Entry point for running jobs with ``python -m riskloom`` or ``spark-submit``."""

import sys

from riskloom.cli import main

sys.exit(main())
