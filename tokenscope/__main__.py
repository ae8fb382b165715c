import sys

from tokenscope.cli import main

sys.exit(main())
