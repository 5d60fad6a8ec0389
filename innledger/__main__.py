"""Entry point for `python -m innledger` and `spark-submit`."""

import sys

from innledger.cli import main

sys.exit(main())
