from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim

from clickloom.llm import queries, sql
from clickloom.llm.exact_dedup import ExactDedup
from tests.llm.corpus import generate_text
from tests.support import assert_matches_sql, assert_rows, data_dir, get_executed_plan

LONG_TEXT = "Ab " * 700_000
EDGE_CASE_ROWS = [
    (1, "Hello"),
    (2, "hELLO"),
    (2, "hELLO"),
    (None, "hello"),
    (3, "École"),
    (4, "école"),
    (5, "ÉCOLE"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "\0"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT.upper() + "X"),
    (12, LONG_TEXT + "y"),
    (None, "alone"),
    (1, "same id, other text"),
]


def test_corpus_duplicates_match_sql(spark):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir()), sql.EXACT_DUPLICATES, data_dir()
    )


def test_edge_case_rows(texts):
    groups = ExactDedup().groups(texts(EDGE_CASE_ROWS))
    expected = [
        (1, 1, 4, True),
        (2, 1, 4, False),
        (2, 1, 4, False),
        (None, 1, 4, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 3, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
        (None, None, 1, True),
        (1, 1, 1, True),
    ]
    assert_rows(groups.drop("text_sha256"), expected)
    assert (
        groups.where("doc_id = 5").first().text_sha256
        == sha256("École".encode()).hexdigest()
    )


def test_keeps_one_row_per_group_and_preserves_columns(texts):
    docs = texts(EDGE_CASE_ROWS)
    deduped_df = ExactDedup(keep="largest").drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df,
        texts([EDGE_CASE_ROWS[i] for i in (1, 5, 6, 8, 9, 10, 12, 13, 14, 15)]),
    )
    assert not any(
        keyword in get_executed_plan(deduped_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_skewed_group_is_split_across_range_partitions_and_merged(
    texts, setting, keep, best
):
    setting("spark.sql.shuffle.partitions", 12)
    rows = [
        (i, "A common opening for all. " + generate_text(0 if i % 2 else i % 500, 6))
        for i in range(3000)
    ]
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text, []).append(doc_id)
    docs, dedup = texts(rows), ExactDedup(keep)

    expected = [
        (
            i,
            best(ids_by_text[text]),
            len(ids_by_text[text]),
            i == best(ids_by_text[text]),
        )
        for i, text in rows
    ]
    assert_rows(dedup.groups(docs).drop("text_sha256"), expected)
    assert_rows(
        dedup.drop_duplicates(docs).select("doc_id"),
        [(best(ids),) for ids in ids_by_text.values()],
    )
    struct_df = docs.select(struct("*").alias("row"))
    sorted_df = dedup._sort(
        struct_df, col("row.doc_id"), col("row.text").cast("binary")
    )
    assert sorted_df.groupBy("range").count().agg(F.max("count")).first()[0] < 500


def test_custom_normalisation(texts):
    deduped_df = ExactDedup(normalise=trim).drop_duplicates(
        texts([(1, " a"), (2, "a "), (3, "A"), (4, None), (5, " ")])
    )
    assert_rows(deduped_df.select("doc_id"), [(1,), (3,), (4,)])


def test_empty_table(texts):
    assert (
        ExactDedup().groups(texts([])).isEmpty()
        and ExactDedup().drop_duplicates(texts([])).isEmpty()
    )
