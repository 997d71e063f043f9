"""``python -m examflow``: list, run and stream the named jobs (see examflow.cli)."""

import sys

from examflow.cli import main

sys.exit(main())
