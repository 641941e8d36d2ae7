"""Command-line entry point for the text jobs: ``python -m sandglass.llm JOB``."""

from sandglass.cli import discover_jobs, main
from sandglass.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
