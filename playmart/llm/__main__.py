"""Command-line entry point for the corpus jobs: `python -m playmart.llm JOB DATA_DIR [options]`."""

from playmart.cli import main
from playmart.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
