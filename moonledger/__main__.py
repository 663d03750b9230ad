import sys

from moonledger.cli import main

sys.exit(main())
