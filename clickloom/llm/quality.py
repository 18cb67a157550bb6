"""Text quality scoring with a factorisation machine (Rendle, "Factorization Machines", ICDM 2010).

Features are hashed words, structural text statistics and optional metadata. Each feature has a weight and a small
latent vector, and pairwise interactions are dot products of those vectors. The sum over all pairs equals half of
(square of the sum - sum of the squares), so scoring is linear in the number of features in a text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from clickloom.functions.columns import ColumnOrName
from clickloom.llm.batches import (
    HASH_MULTIPLIER,
    unflatten_lists,
    flatten_lists,
    hash_tokens,
    hash_words,
    apply_text_udf,
    row_sums,
    count_row_features,
    text_bytes,
    top_bits,
)
from clickloom.llm.training import (
    Adam,
    SampleLimits,
    binary_labels,
    minibatches,
    sigmoid,
)

HASH_BITS = 16
# Each class yields one statistic, based on its fraction of the text's bytes. The last class is all non-ASCII bytes.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 6
FEATURE_SCHEMA = "statistics array<double>, hashes array<int>, values array<float>"
# Word features are numerous and sparse, so they get stronger weight decay than the statistics.
WORD_DECAY = 1e-2
STATISTIC_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine for text quality.

    ``weights`` and ``factors`` have one row per statistic, followed by one per word or metadata hash bucket.
    """

    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(
        self, text: ColumnOrName, metadata: Sequence[ColumnOrName] = ()
    ) -> Column:
        """Return the probability that the full text is high quality. ``metadata`` must match the training columns.

        Null text is treated as an empty string and scored normally. A null metadata value is its own category.
        """

        def score_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(self._logits(*self._features(describe(texts, categories)))[0])
            )

        return apply_text_udf(score_batch, "double", text, _hash_metadata(metadata))

    def _features(
        self, raw_features: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format (row indices, feature indices, values), sorted by row."""
        statistics = (
            raw_features.field("statistics")
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_STATISTICS)
        )
        z_scores = np.clip((statistics - self.centre) / self.spread, -4, 4)
        rows, hashes = flatten_lists(raw_features.field("hashes"))
        dense_rows, dense_features = np.indices(z_scores.shape)
        rows = np.append(dense_rows, rows)
        order = np.argsort(rows, kind="stable")
        values = np.append(z_scores, raw_features.field("values").flatten().to_numpy())
        return (
            rows[order],
            np.append(dense_features, NUM_STATISTICS + hashes)[order],
            values[order],
        )

    def _logits(
        self, rows: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the sum of its scaled latent vectors."""
        scaled = self.factors.take(features, axis=0) * values[:, None]
        sums = row_sums(rows, scaled, rows[-1] + 1)
        unary_terms = (
            self.weights[features] * values - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            self.bias + np.bincount(rows, unary_terms) + (sums * sums).sum(1) / 2,
            sums,
        )

    def _gradients(
        self, raw_features: pa.StructArray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean log loss with respect to the bias, weights and factors."""
        rows, features, values = self._features(raw_features)
        logits, sums = self._logits(rows, features, values)
        errors = (sigmoid(logits) - labels) / len(labels)

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(
                features, errors[rows] * terms, len(self.weights)
            ).astype(self.factors.dtype)

        all_interactions = np.column_stack(
            [sum_by_feature(values * factor_sums[rows]) for factor_sums in sums.T]
        )
        self_interactions = sum_by_feature(values * values)[:, None] * self.factors
        return [
            errors.sum(keepdims=True),
            sum_by_feature(values),
            all_interactions - self_interactions,
        ]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    sample: SampleLimits = SampleLimits(),
    rank: int = 4,
    steps: int = 300,
    text: str = "text",
    doc_id: str = "doc_id",
) -> QualityModel:
    """Train on a bounded ``sample`` of ``labels`` (``doc_id, label``), where 1 is high quality and 0 is low.

    ``metadata`` lists categorical columns of ``docs``, such as site type. With no labels, every text scores 0.5.
    """
    inputs = docs.select(
        col(text).alias("text"), doc_id, _hash_metadata(metadata).alias("categories")
    )
    sampled = sample.draw(
        inputs, binary_labels(labels), doc_id=doc_id, others=["categories"]
    )
    features_col = apply_text_udf(
        describe, FEATURE_SCHEMA, "text", col("categories")
    ).alias("described")
    table = sampled.select("turn", "label", features_col).toArrow().sort_by("turn")
    return fit_factorization_machine(
        table["described"].combine_chunks(),
        table["label"].to_numpy(),
        rank,
        steps,
        sample.seed,
    )


def fit_factorization_machine(
    raw_features: pa.StructArray, labels: np.ndarray, rank: int, steps: int, seed: int
) -> QualityModel:
    """Fit a model to the features extracted by :func:`describe`."""
    rng = np.random.default_rng(seed)
    size = NUM_STATISTICS + 2**HASH_BITS
    statistics = (
        raw_features.field("statistics")
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_STATISTICS)
    )
    if not len(labels):
        return QualityModel(
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            np.zeros(1),
            np.zeros(size),
            np.zeros((size, 1)),
        )
    factors = rng.normal(0, 0.02, (size, rank)).astype(np.float32)
    model = QualityModel(
        statistics.mean(0),
        statistics.std(0) + 0.05,
        np.zeros(1),
        np.zeros(size, np.float32),
        factors,
    )

    decay = np.where(
        np.arange(size) < NUM_STATISTICS, STATISTIC_DECAY, WORD_DECAY
    ).astype(np.float32)
    optimiser = Adam([model.bias, model.weights, model.factors], rate=0.05, steps=steps)
    for batch in minibatches(len(labels), 128, steps, rng):
        bias_grad, weight_grad, factor_grad = model._gradients(
            raw_features.take(batch), labels[batch]
        )
        optimiser.step(
            [
                bias_grad,
                weight_grad + decay * model.weights,
                factor_grad + decay[:, None] * model.factors,
            ]
        )
    return model


def describe(texts: pa.Array, categories: pa.Array) -> pa.StructArray:
    """Extract each text's features as a ``FEATURE_SCHEMA`` struct.

    A word's value is the square root of its relative term frequency. Categorical features have the value 1.
    """
    n_rows = len(texts)
    word_rows, words = hash_words(texts)
    total_words = np.bincount(word_rows, minlength=n_rows).clip(1)
    rows, hashes, counts = count_row_features(word_rows, top_bits(words, HASH_BITS))
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, rows, counts - 1)

    sizes, data = text_bytes(texts)
    hist = np.bincount(
        np.repeat(np.arange(n_rows) * 256, sizes) + data, minlength=n_rows * 256
    ).reshape(n_rows, 256)
    same_row = word_rows[1:] == word_rows[:-1]
    statistics = [
        *(
            np.sqrt(hist[:, list(byte_class)].sum(1) / sizes.clip(1))
            for byte_class in BYTE_CLASSES
        ),
        np.log1p(sizes),
        np.log1p(sizes / total_words),
        max_repeats / total_words,
        np.bincount(rows, counts - 1, n_rows) / total_words,
        _duplicate_ratio(
            word_rows[1:][same_row],
            (words[:-1] * HASH_MULTIPLIER + words[1:])[same_row],
            n_rows,
        ),
        _duplicate_ratio(*hash_tokens(pc.split_pattern(texts, "\n")), n_rows),
    ]

    category_rows, category_hashes = flatten_lists(categories)
    insert_positions = np.searchsorted(rows, category_rows)
    values = np.insert(np.sqrt(counts / total_words[rows]), insert_positions, 1).astype(
        np.float32
    )
    hashes = np.insert(
        hashes, insert_positions, category_hashes % 2**HASH_BITS
    ).astype(np.int32)
    rows = np.insert(rows, insert_positions, category_rows)
    dense = unflatten_lists(
        np.repeat(np.arange(n_rows), NUM_STATISTICS),
        np.column_stack(statistics).ravel(),
        n_rows,
    )
    fields = [
        dense,
        unflatten_lists(rows, hashes, n_rows),
        unflatten_lists(rows, values, n_rows),
    ]
    return pa.StructArray.from_arrays(fields, ["statistics", "hashes", "values"])


def _duplicate_ratio(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the fraction of each row's items that duplicate an earlier item."""
    distinct_rows, _, counts = count_row_features(rows, top_bits(hashes, 32))
    return np.bincount(distinct_rows, counts - 1, n_rows) / np.bincount(
        rows, minlength=n_rows
    ).clip(1)


def _hash_metadata(metadata: Sequence[ColumnOrName]) -> Column:
    return array(
        *(xxhash64(lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<bigint>")
