"""Entry point for ``python -m rootzone`` and for ``spark-submit``."""

import sys

from rootzone.cli import main

sys.exit(main())
