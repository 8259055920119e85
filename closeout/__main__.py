"""Entry point for `python -m closeout` and spark-submit."""

import sys

from closeout.cli import main

sys.exit(main())
