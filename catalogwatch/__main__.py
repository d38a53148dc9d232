import sys

from catalogwatch.cli import main

sys.exit(main())
