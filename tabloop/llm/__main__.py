"""CLI entry point for the corpus jobs: ``python -m tabloop.llm JOB DATA_DIR [options]``."""

from tabloop.__main__ import main
from tabloop.catalog import discover_jobs
from tabloop.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
