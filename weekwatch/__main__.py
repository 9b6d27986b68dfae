import sys

from weekwatch.cli import main

sys.exit(main())
