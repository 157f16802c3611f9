import sys

from pitchframe.cli import main

sys.exit(main())
