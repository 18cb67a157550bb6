"""Entry points that run word counts on stored tables. For text files, see :mod:`clickloom.jobs.words.counts`."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.words import recent
from clickloom.streaming.backfill import StoredLog, backfill


def recent_search_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search word counts over a 15-second window that slides every five seconds."""
    log = StoredLog(spark, data_dir, "visit_actions", recent.action_seconds())
    return backfill(recent.start_recent_search_words, log).read("counts")
