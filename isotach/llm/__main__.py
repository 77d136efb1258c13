"""Run a corpus job as ``python -m isotach.llm JOB DATA_DIR``."""

import sys

from isotach.cli import main
from isotach.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
