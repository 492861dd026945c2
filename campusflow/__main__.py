import sys

from campusflow.cli import main

sys.exit(main())
