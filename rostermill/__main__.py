import sys

from rostermill.cli import main

sys.exit(main())
