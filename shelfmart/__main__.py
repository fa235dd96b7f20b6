import sys

from shelfmart.cli import main

sys.exit(main())
