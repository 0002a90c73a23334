"""Run one corpus job over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from wagemart.llm import jobs
from wagemart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.line_dedup,
        jobs.substring_dedup,
        jobs.suffix_dedup,
        jobs.simhash_groups,
        jobs.contaminated_documents,
        jobs.pseudonymised_documents,
        jobs.token_counts,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wagemart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "folder", help="holds documents.parquet, and labels or benchmark if needed"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
