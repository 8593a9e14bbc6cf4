"""The command line of the corpus jobs: `python -m refundery.llm JOB DATA_DIR [options]`."""

from refundery.catalog import discover_jobs
from refundery.cli import main
from refundery.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
