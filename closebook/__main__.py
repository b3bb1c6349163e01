"""Entry point for `python -m closebook` and for spark-submit."""

import sys

from closebook.cli import main

sys.exit(main())
