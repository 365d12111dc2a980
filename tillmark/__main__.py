"""CLI entry point. Run ``python -m tillmark --help`` or pass this file to ``spark-submit``."""

import sys

from tillmark.cli import main

sys.exit(main())
