import sys

from txnflow.cli import main

sys.exit(main())
