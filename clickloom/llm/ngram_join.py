"""Similarity join of documents on their word n-gram sets, using MinHash LSH.

Text is split on whitespace and lowercased. A text with fewer than ``n`` words yields a single n-gram. Each n-gram is
stored as a 64-bit hash, and candidate pairs are verified against the full n-gram sets of both texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from clickloom.llm.batches import (
    HASH_MULTIPLIER,
    flatten_lists,
    hash_words,
    apply_text_udf,
    run_starts,
    mix_hashes,
    intersection_sizes,
)
from clickloom.llm.links import (
    SimilarityMeasure,
    link_similar_rows,
    select_one_row_per_key,
    row_key,
)

SIGNATURE_SCHEMA = "digest binary, elements int, buckets array<bigint>"


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Choose the banding that minimises false positives while achieving ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        low_similarities = np.linspace(0, threshold, 100)
        options = [
            cls(
                math.ceil(
                    math.log1p(-recall) / math.log1p(-min(threshold**rows, recall))
                ),
                rows,
            )
            for rows in range(1, max_hashes + 1)
        ]
        within_budget = [
            option for option in options if option.bands * option.rows <= max_hashes
        ]
        return min(
            within_budget or options[:1],
            key=lambda option: option.chance(low_similarities).mean(),
        )

    def chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class NgramJoin:
    """Matches texts with a Jaccard similarity of at least ``threshold``, with no false positives.

    A pair exactly at the threshold is found with probability ``recall``. The probability rises with similarity, and
    identical n-gram sets always match. Texts that are null or contain no words never match. Each row is treated as a
    document, so duplicate rows match each other. Null ids sort last. The input is scanned more than once.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    seed: int = 0

    def classes(
        self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Cluster near-duplicates, returning ``doc_id, class_id, n_links, kept`` for each row.

        ``n_links`` is the number of direct matches. ``class_id`` is the smallest id in the connected component, and
        ``kept`` flags the document with that id.
        """
        return self._link(docs, text, doc_id).select(
            col("key.id").alias(doc_id),
            col("first.id").alias("class_id"),
            "n_links",
            (col("key") == col("first")).alias("kept"),
        )

    def drop_duplicates(
        self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
        canonical_keys = (
            self._link(docs, text, doc_id)
            .filter(col("key") == col("first"))
            .select("key")
        )
        keyed_rows = docs.select(
            row_key(doc_id, text).alias("key"), struct("*").alias("row")
        )
        return select_one_row_per_key(keyed_rows, canonical_keys, "key").select("row.*")

    def _link(self, docs: DataFrame, text: str, doc_id: str) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall)
        contents = docs.select(
            row_key(doc_id, text).alias("key"), col(text).alias("content")
        )
        signature = apply_text_udf(
            lambda texts: self._sign(texts, banding), SIGNATURE_SCHEMA, "content"
        )
        signatures = contents.select("key", signature.alias("signature")).select(
            "key", "signature.*"
        )
        measure = SimilarityMeasure(
            self._jaccard, self.threshold, halfway=(1 + self.threshold) / 2
        )
        return link_similar_rows(
            signatures,
            contents.withColumn("content", make_valid_utf8("content")),
            measure,
        )

    def _sign(self, texts: pa.Array, banding: Banding) -> pa.StructArray:
        sets = ngram_sets(texts, self.n)
        rows, ngrams = flatten_lists(sets)
        starts = run_starts(rows)
        digests = [None] * len(texts)
        for row, row_ngrams in zip(rows[starts], np.split(ngrams, starts[1:])):
            digests[row] = xxhash.xxh3_128_digest(row_ngrams)

        # The 32-bit values are already hashed, so multiplying by an odd number is enough to permute them.
        coeffs = np.random.default_rng(self.seed).integers(
            2**32, size=(banding.bands, banding.rows), dtype=np.uint32
        )
        hashes = ngrams.astype(np.uint32)
        buckets = np.zeros((len(texts), banding.bands), np.uint64)
        for band, band_coeffs in enumerate(coeffs | 1):
            bucket = np.full(len(starts), band, np.uint64)
            for coeff in band_coeffs:
                bucket = bucket * HASH_MULTIPLIER + np.minimum.reduceat(
                    hashes * coeff, starts
                )
            buckets[rows[starts], band] = bucket
        bucket_lists = pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))
        fields = [
            pa.array(digests, pa.binary()),
            pc.list_value_length(sets),
            bucket_lists,
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "elements", "buckets"])

    def _jaccard(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        left_sets = ngram_sets(left, self.n)
        right_sets = ngram_sets(right, self.n)
        intersections = intersection_sizes(left_sets, right_sets)
        size_sums = np.add.outer(
            *(pc.list_value_length(sets).to_numpy() for sets in (left_sets, right_sets))
        )
        return intersections / (size_sums - intersections)


def ngram_sets(texts: pa.Array, n: int) -> pa.ListArray:
    """Return the distinct word n-gram hashes of each text in ascending order."""
    rows, words = hash_words(texts)
    # Zero padding stops n-grams from spanning two texts and fills out texts with fewer than n words.
    positions = np.arange(len(words)) + rows * (n - 1)
    padded = np.zeros(len(words) + len(texts) * (n - 1), np.uint64)
    padded[positions] = words
    word_counts = np.bincount(rows, minlength=len(texts))
    ngram_counts = np.minimum(word_counts, np.maximum(word_counts - n + 1, 1))
    starts = positions[
        np.arange(len(words))
        < (np.cumsum(word_counts) - word_counts + ngram_counts)[rows]
    ]

    hashes = padded[starts]
    for offset in range(1, n):
        hashes = hashes * HASH_MULTIPLIER + padded[starts + offset]
    sorted_hashes = map(
        np.sort, np.split(mix_hashes(hashes), np.cumsum(ngram_counts))[:-1]
    )
    return pa.array(
        [row_hashes[run_starts(row_hashes)] for row_hashes in sorted_hashes],
        pa.list_(pa.uint64()),
    )
