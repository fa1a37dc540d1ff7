"""``python -m tabletext``: see :mod:`tabletext.cli`."""

import sys

from tabletext.cli import main

sys.exit(main())
