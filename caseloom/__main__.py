import sys

from caseloom.cli import main

sys.exit(main())
