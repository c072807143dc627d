"""Entry point for ``python -m carefold`` and ``spark-submit``."""

import sys

from carefold.cli import main

sys.exit(main())
