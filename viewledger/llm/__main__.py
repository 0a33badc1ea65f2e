"""Command-line interface for the corpus jobs: ``python -m viewledger.llm <job> --source <folder> [options]``."""

from viewledger.cli import main
from viewledger.jobs import discover_jobs
from viewledger.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
