import sys

from raceform.cli import main

sys.exit(main())
