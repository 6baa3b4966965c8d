import sys

from goalmart.cli import main

sys.exit(main())
