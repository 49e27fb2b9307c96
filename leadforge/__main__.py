"""``python -m leadforge``: run one job (see ``leadforge.cli``)."""

import sys

from leadforge.cli import main

sys.exit(main())
