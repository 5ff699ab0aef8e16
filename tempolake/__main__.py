"""Entry point for `python -m tempolake` and spark-submit."""

import sys

from tempolake.cli import main

sys.exit(main())
