"""Score toxicity with a linear model over character n-grams, scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams", ACL 2012. Character n-grams also match inflected and misspelt insults.
Only n-grams associated with the toxic class are weighted, so polite words cannot offset toxic ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from clickloom.functions.columns import ColumnOrName
from clickloom.llm.batches import (
    HASH_MULTIPLIER,
    unflatten_lists,
    flatten_lists,
    apply_text_udf,
    run_starts,
    slices,
    count_row_features,
    top_bits,
)
from clickloom.llm.training import SampleLimits, binary_labels, sigmoid
from clickloom.plans.scratch import store

NGRAM_ORDERS = range(4, 8)
HASH_BITS = 22
# Normalize counts per this many characters so incidental matches do not accumulate in long texts.
UNIT_CHARS = 600
PASSAGE_CHARS = 4_000
# Pseudo-counts per n-gram, divided between the classes in proportion to their sizes.
SMOOTHING = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier holding the selected n-gram hashes, their log-count ratios and weights, and the bias."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the maximum toxicity score, from 0 to 1, over all of the text's passages of up to ``PASSAGE_CHARS``.

        Null, empty and very short texts have no n-grams and get the model's lowest score.
        """
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, passages = _split_passages(texts)
        logits = np.full(len(passages), self.bias)
        for row_slice in slices(pc.binary_length(passages)):
            passage_indices, columns, values = self._features(passages[row_slice])
            logits[row_slice] += np.bincount(
                passage_indices, values * self.weights[columns], len(logits[row_slice])
            )
        return pa.array(sigmoid(np.maximum.reduceat(logits, run_starts(rows))))

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: row indices, column indices and values."""
        rows, ngrams, counts = _count_ngrams(texts, self._wanted)
        columns = np.searchsorted(self.ngrams, ngrams)
        length_norms = np.maximum(pc.utf8_length(texts).to_numpy() / UNIT_CHARS, 1)
        return (
            rows,
            columns,
            np.log1p(counts / length_norms[rows]) * self.ratios[columns],
        )

    def _feature_lists(self, texts: pa.Array) -> pa.StructArray:
        rows, columns, values = self._features(texts)
        lists = [
            unflatten_lists(rows, array, len(texts))
            for array in (columns.astype(np.int32), values)
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    @cached_property
    def _wanted(self) -> np.ndarray:
        ngram_mask = np.zeros(2**HASH_BITS, bool)
        ngram_mask[self.ngrams] = True
        return ngram_mask


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    features: int = 2048,
    text: str = "text",
    doc_id: str = "doc_id",
) -> ToxicityModel:
    """Train a toxicity model on a bounded ``sample`` of labelled documents.

    ``labels`` has columns ``doc_id, label``, with 1 for toxic and 0 for clean. Spark counts the n-grams and selects
    the top ``features`` of them; only their feature values for the sample are collected to the driver. Classes are
    weighted equally. If a class is missing, every text gets the same score: 0.5 if there are no labels, and otherwise
    a score biased towards the class that is present.
    """
    sample_df = sample.draw(docs, binary_labels(labels), text, doc_id)
    selected = np.array(
        sorted(_select_toxic_ngrams(sample_df, features)), np.float64
    ).reshape(-1, 2)
    untrained = ToxicityModel(
        selected[:, 0].astype(np.int64), selected[:, 1], np.zeros(len(selected)), 0.0
    )

    feature_col = apply_text_udf(
        untrained._feature_lists, "columns array<int>, values array<double>", "text"
    )
    table = (
        sample_df.select("turn", "label", feature_col.alias("x"))
        .select("turn", "label", "x.*")
        .toArrow()
        .sort_by("turn")
    )
    (rows, columns), (_, values) = (
        flatten_lists(table[name].combine_chunks()) for name in ("columns", "values")
    )
    weights = _fit_logistic(
        rows, columns, values, table["label"].to_numpy(), len(selected)
    )
    return replace(untrained, weights=weights[:-1], bias=float(weights[-1]))


def _select_toxic_ngrams(
    sample_df: DataFrame, max_features: int
) -> list[tuple[int, float]]:
    """Return the n-grams most strongly associated with the toxic class, with their log-count ratios."""
    partial_df = sample_df.select("text", "label").mapInArrow(
        _count_document_frequencies, "ngram int, clean bigint, toxic bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts_df = store(partial_df.groupBy("ngram").agg(*sums), "ngram-counts")
    total_clean, total_toxic = counts_df.agg(*sums).first()
    if not total_clean or not total_toxic:
        return []

    toxic_fraction = total_toxic / (total_clean + total_toxic)
    clean, toxic = col("clean"), col("toxic")
    ratio = log(
        (toxic / toxic_fraction + SMOOTHING)
        / (clean / (1 - toxic_fraction) + SMOOTHING)
    )
    # The G statistic favours ratios supported by many documents over those supported by only a few.
    g_statistic = sum(
        when(
            observed > 0,
            observed * log(observed / ((clean + toxic) * expected_fraction)),
        ).otherwise(0)
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    return (
        counts_df.filter(ratio > 0)
        .orderBy(-g_statistic * ratio, "ngram")
        .select("ngram", ratio)
        .take(max_features)
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["text"])):
            rows, ngrams, _ = _count_ngrams(batch["text"][row_slice])
            np.add.at(
                counts.reshape(-1),
                batch["label"][row_slice].to_numpy()[rows] << HASH_BITS | ngrams,
                np.int32(1),
            )
    seen = np.flatnonzero(counts.any(0))
    yield pa.record_batch(
        [seen.astype(np.int32), *counts[:, seen].astype(np.int64)],
        ["ngram", "clean", "toxic"],
    )


def _count_ngrams(
    texts: pa.Array, ngram_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, hashes and counts of each lower-cased text's n-grams, filtered by ``ngram_mask`` if given."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    hashes = np.zeros_like(code_points)
    rows = []
    ngrams = []
    for order in range(1, NGRAM_ORDERS.stop):
        last_chars = code_points[order - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes += last_chars
        hashes *= HASH_MULTIPLIER
        if order in NGRAM_ORDERS:
            buckets = top_bits(hashes, HASH_BITS)
            starts = (
                np.arange(len(buckets))
                if ngram_mask is None
                else np.flatnonzero(ngram_mask.take(buckets))
            )
            starts = starts[row_indices[starts] == row_indices[starts + order - 1]]
            rows.append(row_indices[starts])
            ngrams.append(buckets[starts])
    return count_row_features(np.concatenate(rows), np.concatenate(ngrams))


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split each text evenly into passages and return their source row indices and texts.

    Passages overlap so that no n-gram is lost at a boundary.
    """
    rows, passages = [], []
    for row, text in enumerate(texts.to_pylist()):
        num_passages = max(1, math.ceil(len(text) / PASSAGE_CHARS))
        stride = math.ceil(len(text) / num_passages)
        passages += [
            text[i * stride : (i + 1) * stride + NGRAM_ORDERS[-1]]
            for i in range(num_passages)
        ]
        rows += [row] * num_passages
    return np.array(rows), pa.array(passages, pa.large_string())


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l1: float = 5e-4,
    l2: float = 1e-4,
    steps: int = 300,
) -> np.ndarray:
    """Fit logistic regression on a sparse matrix using accelerated proximal gradient descent.

    Return the non-negative weights followed by the bias.
    """
    num_rows = len(labels)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]
    rows = np.append(rows, np.arange(num_rows))
    columns = np.append(columns, np.full(num_rows, num_features))
    values = np.append(values, np.ones(num_rows))
    # A diagonal bound on the curvature gives the largest safe step size for each weight.
    curvature = (
        np.bincount(
            columns,
            values * (np.bincount(rows, values, num_rows) * sample_weights)[rows],
            num_features + 1,
        )
        / 4
        + l2
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(steps):
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[columns], num_rows)) - labels
        ) * sample_weights
        updated = (
            lookahead
            - (
                np.bincount(columns, values * errors[rows], num_features + 1)
                + l2 * lookahead
            )
            / curvature
        )
        updated[:-1] = np.maximum(updated - l1 / curvature, 0)[:-1]
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
