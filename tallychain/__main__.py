"""Entry point for ``python -m tallychain`` and for ``spark-submit``."""

import sys

from tallychain.cli import main

sys.exit(main())
