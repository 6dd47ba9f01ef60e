"""Command-line entry point."""

import sys

from wedgework.cli import main

sys.exit(main())
