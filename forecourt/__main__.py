"""Entry point for ``python -m forecourt`` and ``spark-submit``."""

import sys

from forecourt.cli import main

sys.exit(main())
