"""Entry point for `python -m stationqc.llm JOB`: runs corpus queries with the main CLI options."""

from stationqc.cli import discover_jobs, main
from stationqc.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
