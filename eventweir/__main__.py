import sys

from eventweir.cli import main

sys.exit(main())
