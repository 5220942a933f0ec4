import sys

from tillwise.llm.cli import main

sys.exit(main())
