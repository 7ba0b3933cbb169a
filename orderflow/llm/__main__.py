"""Command line for the corpus jobs: `python -m orderflow.llm JOB SOURCE [options]`."""

from orderflow.catalog import discover_jobs
from orderflow.cli import main
from orderflow.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
