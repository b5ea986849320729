"""Run a training-data job: ``python -m tabulyst.llm JOB TABLES [--output DIR]``."""

from tabulyst.cli import main
from tabulyst.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
