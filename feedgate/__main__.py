import sys

from feedgate.cli import main

sys.exit(main())
