"""Run one corpus job on a data folder, and print its result or write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deckmill.llm import jobs
from deckmill.session import with_recommended_settings

JOBS = {
    job.__name__: job
    for job in (
        jobs.line_frequency_rules,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.license_report,
        jobs.secret_report,
        jobs.simhash_groups,
        jobs.source_mix,
        jobs.sentencepiece_round_trip,
        jobs.warc_round_trip,
        jobs.embedding_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deckmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("--output", help="new folder to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"deckmill {args.job}").getOrCreate()
    result = JOBS[args.job](with_recommended_settings(spark), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
