"""Apply one corpus operator to a folder of stored tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickloom.llm import queries
from clickloom.session import build_session

COMMANDS = {
    "languages": queries.language_predictions,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "urls": queries.url_verdicts,
    "exact-duplicates": queries.exact_duplicates,
    "near-duplicates": queries.near_duplicates,
    "embedding-duplicates": queries.embedding_duplicates,
    "token-index": queries.token_index,
    "pieces": queries.piece_ids,
    "mix": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description=__doc__
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
