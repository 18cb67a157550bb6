"""Word counts over the ``line`` column, split on spaces and line breaks with case and punctuation preserved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, explode, split
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.functions.text import words
from clickloom.sources.files import read_lines
from clickloom.sources.tables import from_rows
from clickloom.streaming.job import MicroBatch, StreamJob

_COUNTER_SCHEMA = "matches bigint, words bigint, total_words bigint"


def count_words(lines: DataFrame) -> DataFrame:
    """Return word counts as ``word, n``. Also supports streaming DataFrames."""
    return (
        lines.select(explode(words("line")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def count_corpus(spark: SparkSession, corpus_path: str, output_path: str) -> DataFrame:
    """Count words in text files, write the counts as text in descending order, and read them back."""
    counts = count_words(read_lines(spark, corpus_path))
    counts.orderBy(desc("n"), "word").select(_format_count_line()).write.text(
        output_path
    )
    return read_counts(spark, output_path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved word counts as ``word, n``."""
    fields = split("line", "\t", 2)
    return read_lines(spark, path).select(
        fields[1].alias("word"), fields[0].cast("bigint").alias("n")
    )


def _format_count_line() -> Column:
    """Format a tab-separated line, with the count first because the word may contain a tab."""
    return concat_ws("\t", "n", "word")


def start_running_counts(job: StreamJob, lines: DataFrame) -> StreamingQuery:
    """Write the updated running total of each word in a micro-batch to ``totals``."""
    return job.start_output("totals", count_words(lines), mode="update")


def read_running_counts(job: StreamJob) -> DataFrame:
    return job.read("totals").groupBy("word").agg(F.max("n").alias("n"))


def start_batch_counts(
    job: StreamJob, lines: DataFrame, prefix: str, suffix: str
) -> StreamingQuery:
    """Write each micro-batch's word counts to the directory ``<prefix>-<batch id>.<suffix>``."""

    def write_batch(batch: MicroBatch) -> None:
        writer = (
            count_words(batch.rows).select(_format_count_line()).write.mode("overwrite")
        )
        writer.text(f"{prefix}-{batch.id}.{suffix}")

    return job.start(lines, write_batch)


def read_batch_counts(spark: SparkSession, prefix: str, suffix: str) -> DataFrame:
    """Aggregate all output directories of :func:`start_batch_counts` into ``word, n, n_batches``."""
    counts = read_counts(spark, f"{prefix}-[0-9]*.{suffix}")
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), count("*").alias("n_batches")
    )


def start_word_counters(job: StreamJob, lines: DataFrame, match: str) -> StreamingQuery:
    """Write each micro-batch's ``matches`` and ``words`` counts and the running ``total_words`` to ``counters``."""

    def update_counters(batch: MicroBatch) -> None:
        matches, batch_words = batch.rows.agg(
            count_if(col("word") == match), count("*")
        ).first()
        previous = batch.carried("counters")
        total_words = batch_words + (
            0 if previous is None else previous.first()["total_words"]
        )
        counters = from_rows(
            job.spark, [(matches, batch_words, total_words)], _COUNTER_SCHEMA
        )
        batch.deliver("counters", counters)
        batch.carry("counters", counters)

    job.declare("counters", StructType.fromDDL(_COUNTER_SCHEMA))
    return job.start(
        lines.select(explode(words("line")).alias("word")), update_counters
    )


def read_counter_totals(job: StreamJob) -> DataFrame:
    """Return the cumulative word count and the sums of the per-batch counters."""
    totals = job.read("counters").agg(
        F.max("total_words").alias("total_words"),
        F.sum("words").alias("batch_words_sum"),
        F.sum("matches").alias("total_matches"),
    )
    return totals.fillna(0)
