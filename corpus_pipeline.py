"""Turn raw documents into the token ids of a training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes a session, the previous stage's output and the data directory. All stages but the last preserve
their input columns. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import queries
from clickloom.llm.ngram_join import NgramJoin
from clickloom.plans.scratch import store
from clickloom.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least half in one of the ``lang`` languages.

    If ``lang`` contains no languages, all documents with at least one letter are kept.
    """
    return queries.language_model(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return queries.KEEP_LATEST_DEDUP.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates. Documents with no words are all kept."""
    return NgramJoin().drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is treated as a separate source."""
    return queries.mix(docs).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id, source, n_pieces, ids, round_trip``.

    Null text produces no token ids.
    """
    return queries.encode_and_check(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, storing each result as Parquet in the shared directory."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
