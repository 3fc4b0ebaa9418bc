import sys

from playmetrics.cli import main

sys.exit(main())
