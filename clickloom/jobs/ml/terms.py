"""Build sparse term-count vectors from documents, with no limit on vocabulary size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    sort_array,
    split,
    struct,
)

from clickloom.functions.columns import with_column_evaluated_once
from clickloom.functions.text import tokenize
from clickloom.jobs.ml.arrays import decompress_array
from clickloom.jobs.ml.word_blocks import map_blocks, to_blocks
from clickloom.operators.joins import broadcast_if_small, join_lookup
from clickloom.operators.ranking import with_index
from clickloom.plans.layout import ensure_min_parallelism
from clickloom.plans.scratch import WorkingTables, eager_shuffle_cleanup
from clickloom.sources.files import split_fields

VOCABULARY_SCHEMA = "word string, word_index bigint"
VECTOR_SCHEMA = (
    "title string, entries array<struct<word_index bigint, word string, n bigint>>"
)
VECTORS_PER_BATCH = 1_000


def count_terms(documents: DataFrame) -> DataFrame:
    """Return ``title, word, n`` term counts for each document's full ``text``, using ``doc_id`` as the title."""
    return count_terms_by_title(documents).select("title", inline("terms"))


def count_terms_by_title(documents: DataFrame) -> DataFrame:
    """Like :func:`count_terms`, but return one row per title with a ``terms`` array of ``word, n`` structs.

    Titles with no words are omitted. Terms are counted map-side; only the words of documents with duplicate
    titles are shuffled.
    """
    titled_docs = documents.selectExpr("string(doc_id) AS title", "text")
    unique_docs, duplicate_docs = _split_duplicate_titles(
        ensure_min_parallelism(titled_docs, "title"), titled_docs.select("title")
    )

    # Run-length encode the sorted words: each count is the difference between consecutive run end positions.
    tokenized = with_column_evaluated_once(
        unique_docs, "words", sort_array(tokenize("text"))
    ).filter(array_size("words") > 0)
    run_ends = expr(
        "filter(sequence(1, size(words)), i -> NOT words[i - 1] <=> get(words, i))"
    )
    terms_sql = "transform(ends, (e, i) -> struct(words[e - 1] AS word, bigint(e - coalesce(get(ends, i - 1), 0)) AS n))"
    unique_title_counts = with_column_evaluated_once(
        tokenized, "ends", run_ends
    ).selectExpr("title", f"{terms_sql} AS terms")

    occurrences = duplicate_docs.select(
        "title", explode(tokenize("text")).alias("word")
    )
    duplicate_title_counts = occurrences.groupBy("title", "word").agg(
        count("*").alias("n")
    )
    return unique_title_counts.union(
        duplicate_title_counts.groupBy("title").agg(collect_list(struct("word", "n")))
    )


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """Parse ``title<TAB>word:n word:n`` lines into ``title, word, n``, skipping malformed lines and pairs."""
    fields = split_fields(lines, "\t", ["title", "counts"]).filter("n_fields = 2")
    pairs = fields.select("title", explode(split("counts", " ")).alias("line"))
    counts = split_fields(pairs, ":", ["word", "n"]).withColumn(
        "n", col("n").try_cast("bigint")
    )
    return counts.filter("n_fields = 2 AND word <> '' AND n > 0").drop("n_fields")


def write_term_vectors(counts: DataFrame, base_dir: str) -> None:
    """Write the vocabulary, indexed alphabetically from 0, and one term vector per title."""
    spark = counts.sparkSession
    with WorkingTables(spark) as tables:
        blocks = tables.store(
            to_blocks(counts.select("title", "word", "n")), "term-blocks"
        )
        words = tables.store(
            blocks.select(explode("words").alias("word")).distinct(), "words"
        )
        with eager_shuffle_cleanup(spark):
            with_index(words, ["word"], "word_index").write.parquet(
                f"{base_dir}/vocabulary"
            )

        vectors = map_blocks(
            blocks, read_vocabulary(spark, base_dir), _to_vectors, VECTOR_SCHEMA
        )
        complete_vectors, partial_vectors = _split_duplicate_titles(
            vectors, blocks.select(explode("titles").alias("title"))
        )
        # Partial aggregation does not shrink collected lists, so repartition first and shuffle the raw rows.
        merged_vectors = (
            partial_vectors.repartition("title")
            .groupBy("title")
            .agg(sort_array(flatten(collect_list("entries"))))
        )
        with eager_shuffle_cleanup(spark):
            complete_vectors.union(merged_vectors).write.parquet(
                f"{base_dir}/vectors", compression="zstd"
            )


def _split_duplicate_titles(
    df: DataFrame, titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose title is unique in ``titles`` and rows whose title is duplicated."""
    duplicate_titles = broadcast_if_small(
        titles.groupBy("title").count().filter("count > 1").select("title")
    )
    return join_lookup(df, duplicate_titles, ["title"], "left_anti"), join_lookup(
        df, duplicate_titles, ["title"], "left_semi"
    )


def _to_vectors(block: dict, vocabulary: pa.Table) -> pa.Table:
    """Convert a block to one term vector per title, with entries sorted by word index."""
    title_positions, word_positions, counts = (
        decompress_array(block[name]) for name in ("title", "word", "n")
    )
    sort_keys = pa.table(
        {
            "title": title_positions,
            "word_index": vocabulary["word_index"].take(word_positions),
            "n": counts,
        }
    ).combine_chunks()
    order = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    entries = (
        vocabulary.select(["word_index", "word"])
        .take(word_positions.take(order))
        .append_column("n", counts.take(order))
    )
    offsets = np.append(0, np.bincount(title_positions.to_numpy()).cumsum())
    entry_lists = pa.ListArray.from_arrays(
        offsets, entries.to_struct_array().combine_chunks()
    )
    vectors = pa.table({"title": block["titles"].values, "entries": entry_lists})
    return pa.Table.from_batches(vectors.to_batches(VECTORS_PER_BATCH))


def read_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{base_dir}/vocabulary")


def read_term_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(VECTOR_SCHEMA).parquet(f"{base_dir}/vectors")
