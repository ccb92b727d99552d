"""``python -m farelake``: see :mod:`farelake.cli`."""

import sys

from farelake.cli import main

sys.exit(main())
