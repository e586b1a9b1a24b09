"""CLI entry point that exposes the corpus queries as jobs: ``python -m feedwharf.llm``."""

from feedwharf.cli import main
from feedwharf.llm import queries
from feedwharf.plans.index import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
