"""Entry point for ``python -m skyledger`` and ``spark-submit``."""

import sys

from skyledger.cli import main

sys.exit(main())
