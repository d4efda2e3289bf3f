"""Command-line entry point for the corpus jobs: ``python -m deskmart.llm JOB``."""

import sys

from deskmart.cli import main
from deskmart.llm import jobs

JOBS = (
    jobs.nearest_neighbours,
    jobs.quality_scores,
    jobs.embedding_duplicates,
    jobs.simhash_duplicates,
    jobs.repeated_passages,
    jobs.packing_plan,
    jobs.byte_bpe_digests,
    jobs.archived_pages,
    jobs.document_languages,
    jobs.secret_findings,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
