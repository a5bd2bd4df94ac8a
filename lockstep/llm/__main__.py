"""Command-line entry point for the corpus jobs: `python -m lockstep.llm JOB ...`."""

import sys

from lockstep.cli import main
from lockstep.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
