import sys

from assayline.cli import main

sys.exit(main())
