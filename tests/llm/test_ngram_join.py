import random

import pyarrow as pa
import pytest

from clickloom.llm import links, queries
from clickloom.llm.ngram_join import Banding, NgramJoin
from tests.llm.corpus import brute_force_connected_components, generate_text, words
from tests.support import assert_rows, data_dir, collect_sorted_rows


def brute_force_dedup(rows):
    token_lists = [(text or "").lower().split() for _, text in rows]
    ngram_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in token_lists
    ]
    ngram_ids = {}
    ngram_sets = [
        {ngram_ids.setdefault(ngram, len(ngram_ids)) for ngram in ngrams}
        for ngrams in ngram_sets
    ]
    adjacency = [
        [not a.isdisjoint(b) and 5 * len(a & b) >= 4 * len(a | b) for b in ngram_sets]
        for a in ngram_sets
    ]
    components = brute_force_connected_components(
        [doc_id for doc_id, _ in rows], adjacency
    )
    return [
        (doc_id, component_id, degree, doc_id == component_id)
        for doc_id, degree, component_id in components
    ]


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_corpus_near_duplicates_match_brute_force(spark):
    rows = collect_sorted_rows(
        queries.read_corpus(spark, data_dir()).select("doc_id", "text")
    )
    expected = brute_force_dedup(rows)
    assert sum(not is_canonical for *_, is_canonical in expected) > 20
    assert_rows(queries.near_duplicates(spark, data_dir()), expected)


def test_multi_block_cluster_chain_and_shared_passage_match_brute_force(
    texts, monkeypatch, setting
):
    monkeypatch.setattr(links, "BLOCK_NODES", 16)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rng = random.Random(0)
    base_words = generate_text(0, 150).split()
    variants = []
    for _ in range(120):
        replacements = dict(
            zip(rng.sample(range(150), rng.randrange(4)), words(rng, 3))
        )
        variants.append(
            " ".join(
                replacements.get(position, word)
                for position, word in enumerate(base_words)
            )
        )
    chain = [numbered(start, start + 104) for start in range(0, 160, 8)]
    passages = [
        generate_text(1, 60) + " " + generate_text(seed, 40) for seed in range(2, 40)
    ]
    rows = list(
        zip(rng.sample(range(1000), 178), variants + chain + passages, strict=True)
    )
    assert_rows(NgramJoin().classes(texts(rows)), brute_force_dedup(rows))


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, texts):
    comparison_count = spark.sparkContext.accumulator(0)
    base_words = numbered(0, 300).split()

    class CountingNgramJoin(NgramJoin):
        def _jaccard(self, left, right):
            comparison_count.add(len(left) * len(right))
            return super()._jaccard(left, right)

    rows = [
        (i, " ".join([*base_words[: i % 300], f"new{i}", *base_words[i % 300 + 1 :]]))
        for i in range(3000)
    ]
    assert_rows(
        CountingNgramJoin().classes(texts(rows)),
        [(i, 0, 2999, i == 0) for i in range(3000)],
    )
    assert comparison_count.value < 2 * len(rows)


def test_edge_case_rows_and_threshold_boundary(texts):
    long_text = generate_text(3, 200_000)
    cases = [
        ((1, numbered(0, 104)), (1, 1, 1, True)),
        ((2, numbered(0, 84)), (2, 1, 1, False)),
        ((3, numbered(200, 304)), (3, 3, 0, True)),
        ((4, numbered(200, 283)), (4, 4, 0, True)),
        ((5, None), (5, 5, 0, True)),
        ((6, ""), (6, 6, 0, True)),
        ((7, " \n"), (7, 7, 0, True)),
        ((8, "Two  Wörds"), (8, 8, 1, True)),
        ((None, "two\nWÖRDS "), (None, 8, 1, False)),
        ((8, "same id, other text"), (8, 8, 0, True)),
        ((9, long_text), (9, 9, 2, True)),
        ((9, long_text), (9, 9, 2, True)),
        ((10, "new start " + long_text), (10, 9, 2, False)),
        (
            (11, long_text[: len(long_text) // 2] + generate_text(4, 100_000)),
            (11, 11, 0, True),
        ),
    ]
    docs = texts([row for row, _ in cases])
    assert_rows(NgramJoin().classes(docs), [expected for _, expected in cases])
    assert_rows(
        NgramJoin().drop_duplicates(docs),
        texts({row for row, expected in cases if expected[-1]}),
    )


def test_empty_table(texts):
    assert NgramJoin().classes(texts([])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (0.02, 0.999), (1, 0.99)],
)
def test_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert (
        banding.chance(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).chance(threshold)
    )


def test_band_collision_rate_matches_theoretical_probability():
    paired_texts = [
        numbered(200 * i, 200 * i + length) for i in range(1000) for length in (104, 84)
    ]
    buckets = (
        NgramJoin()
        ._sign(pa.array(paired_texts), Banding(24, 5))
        .field("buckets")
        .flatten()
        .to_numpy()
    )
    left_buckets, right_buckets = buckets.reshape(1000, 2, 24).transpose(1, 0, 2)
    assert (left_buckets == right_buckets).mean() == pytest.approx(0.8**5, abs=0.01)
    assert (left_buckets == right_buckets).any(1).all()
