"""Command-line entry point for the corpus jobs."""

from lendframe.cli import main
from lendframe.jobs import get_module_jobs
from lendframe.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
