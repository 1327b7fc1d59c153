"""Entry point for `python -m acerto` and `spark-submit acerto/__main__.py`."""

import sys

from acerto.cli import main

sys.exit(main())
