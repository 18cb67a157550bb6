from collections import Counter

from pyspark.sql.functions import lit

from clickloom.llm.sentence_pieces import SentencePieces
from clickloom.plans.scratch import store
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    document,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


def test_each_stage_drops_only_expected_rows(spark, table):
    languages = [*SYLLABLES] * 40
    clean_rows = [
        document(i, generate_text(i, 100, lang), lang, "web" if i < 100 else "books")
        for i, lang in enumerate(languages)
    ]
    clean_rows += [
        document(None, generate_text(500, 80), None, None),
        document(120, generate_text(501, 3000)),
    ]
    no_language_rows = [
        document(200, None),
        document(201, ""),
        document(202, "12 + 34"),
    ]
    exact_duplicates = [document(-1, clean_rows[0][1].upper()), clean_rows[3]]
    near_duplicates = [
        document(300, clean_rows[6][1] + " one more"),
        document(301, "one more " + clean_rows[6][1]),
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        clean_rows + no_language_rows + exact_duplicates + near_duplicates,
    )
    docs = docs.withColumns({name: lit(0) for name in CONFLICTING_COLUMN_NAMES})

    results = [docs]
    for name, stage in STAGES:
        results.append(store(stage(spark, results[-1], "unused"), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df = (
        result.drop(*CONFLICTING_COLUMN_NAMES) for result in results[1:-1]
    )
    assert_rows(language_filtered_df, clean_rows + exact_duplicates + near_duplicates)
    assert_rows(exact_deduped_df, clean_rows + near_duplicates)
    assert_rows(near_deduped_df, clean_rows)

    sampled_rows = collect_sorted_rows(mixed_df)
    source_counts = Counter(source for _, _, _, source, _ in sampled_rows)
    assert (
        set(sampled_rows) < set(clean_rows)
        and source_counts["web"] < 90
        and source_counts[None] == 2
    )
    processor = SentencePieces.load().model.processor
    expected = [
        (doc_id, processor.encode(text), True) for doc_id, text, *_ in sampled_rows
    ]
    assert_rows(results[-1].select("doc_id", "ids", "round_trip"), expected)


def test_empty_input_produces_empty_output(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = run(spark, str(tmp_path))
    assert (
        encoded_df.columns == ["doc_id", "source", "n_pieces", "ids", "round_trip"]
        and encoded_df.isEmpty()
    )
