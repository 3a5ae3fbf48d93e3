import sys

from loadbay.cli import main

sys.exit(main())
