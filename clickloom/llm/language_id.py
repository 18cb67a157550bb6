"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-length windows that overlap by about one kernel width. Every window is
convolved with filters of several widths, max-pooled and classified by a softmax layer. A text's probabilities are the
length-weighted mean over its windows, so its score approximates the fraction written in the predicted language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct

from clickloom.functions.columns import ColumnOrName
from clickloom.llm.batches import unflatten_lists, apply_text_udf, row_sums, text_bytes
from clickloom.llm.training import Adam, SampleLimits, minibatches

UNDETERMINED = "und"
LETTER = r"\pL"
KERNEL_WIDTHS = (2, 3, 5)
WINDOW_BYTES = 128
STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
# Sized so that a batch's feature maps fit in the CPU cache.
BATCH_WINDOWS = 32


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN language classifier.

    ``filters`` holds one array of shape ``(width, 256, num_filters)`` per kernel width. ``weights`` and ``bias`` are
    the parameters of the softmax layer.
    """

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted ``lang`` and a ``score`` in [0, 1]. Ties are broken by language sort order.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        return apply_text_udf(self._identify, "lang string, score double", text)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score`` for a known language, preserving all columns.

        A model with no languages cannot score texts, so it only drops those without letters.
        """
        if not self.languages:
            return docs.filter(col(text).rlike(LETTER))
        scored = docs.select(
            struct("*").alias("row"), self.identify(text).alias("found")
        )
        return scored.filter(
            (col("found.lang") != UNDETERMINED) & (col("found.score") >= min_score)
        ).select("row.*")

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            row_indices, lengths, windows = _extract_byte_windows(texts)
            batches = np.split(
                windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS)
            )
            pooled = np.vstack(
                [
                    np.hstack([fmap.max(0) for fmap in self._responses(batch)])
                    for batch in batches
                ]
            )
            weighted_sums = row_sums(
                row_indices, self._softmax(pooled) * lengths[:, None], len(texts)
            )
            has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities[has_letter, 1:] = weighted_sums[has_letter] / weighted_sums[
                has_letter
            ].sum(1, keepdims=True)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(1)], ["lang", "score"]
        )

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape ``(positions, windows, filters)`` per kernel width.

        Convolution over one-hot bytes reduces to a sum of table lookups.
        """
        byte_ids = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for kernel in self.filters:
            num_positions = len(byte_ids) - len(kernel) + 1
            fmap = kernel[0].take(byte_ids[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(
                    byte_ids[offset : offset + num_positions], axis=0
                )
            feature_maps.append(fmap)
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled.astype(np.float64) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the filters, weights and bias."""
        feature_maps = self._responses(windows)
        pooled = np.hstack([fmap.max(0) for fmap in feature_maps])
        logit_grads = (
            self._softmax(pooled) - np.eye(len(self.languages))[labels]
        ) / len(labels)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, fmap, pooled_grad in zip(
            kernel_grads,
            feature_maps,
            np.hsplit(logit_grads @ self.weights.T, len(feature_maps)),
        ):
            # Max pooling propagates the gradient only to the bytes at each filter's maximum activation.
            argmax = fmap.argmax(0)
            for offset, grad in enumerate(kernel_grad):
                np.add.at(
                    grad,
                    (
                        np.take_along_axis(windows, argmax + offset, 1),
                        np.arange(grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(0)]


def train_language_id(
    docs: DataFrame,
    sample: SampleLimits = SampleLimits(),
    windows_per_text: int = 8,
    filters: int = 16,
    steps: int = 800,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
) -> LanguageModel:
    """Train a language classifier on a bounded ``sample`` of the rows with a non-null ``lang`` label.

    At most ``windows_per_text`` evenly spaced windows are collected from each sampled text. ``filters`` is the number
    of filters per kernel width; increase it and ``steps`` for more than a handful of languages.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        row_indices, lengths, windows = _extract_byte_windows(texts)
        counts = np.bincount(row_indices, minlength=len(texts))
        selected = (np.cumsum(counts) - counts)[:, None] + np.outer(
            counts, range(windows_per_text)
        ) // windows_per_text
        selected = np.intersect1d(selected, np.flatnonzero(lengths))
        return unflatten_lists(
            row_indices[selected],
            pa.array(map(bytes, windows[selected]), pa.binary()),
            len(texts),
        )

    sampled = sample.draw(
        docs, docs.select(doc_id, col(lang).cast("string").alias("label")), text, doc_id
    )
    windowed = sampled.select(
        "turn",
        "label",
        apply_text_udf(sample_windows, "array<binary>", "text").alias("windows"),
    )
    table = windowed.select(
        "turn", "label", explode("windows").alias("window")
    ).toArrow()
    table = table.sort_by([("turn", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    windows = text_bytes(table["window"].combine_chunks())[1].reshape(-1, WINDOW_BYTES)
    return fit_network(windows, labels, languages.tolist(), filters, steps, sample.seed)


def fit_network(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: list[str],
    filters: int,
    steps: int,
    seed: int,
) -> LanguageModel:
    """Train the network on byte windows. ``labels`` are indices into ``languages``."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        [
            rng.normal(0, 0.05, (width, 256, filters)).astype(np.float32)
            for width in KERNEL_WIDTHS
        ],
        rng.normal(0, 0.2, (len(KERNEL_WIDTHS) * filters, len(languages))),
        np.zeros(len(languages)),
    )
    optimiser = Adam(
        [*model.filters, model.weights, model.bias], rate=0.02, steps=steps
    )
    for batch in minibatches(len(labels), 2 * BATCH_WINDOWS, steps, rng):
        # Randomly truncate windows so that the network also learns to classify short texts.
        lengths = 2 ** rng.uniform(3, np.log2(WINDOW_BYTES) + 1, (len(batch), 1))
        optimiser.step(
            model._gradients(
                windows[batch] * (np.arange(WINDOW_BYTES) < lengths), labels[batch]
            )
        )
    return model


def _extract_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source row index, unpadded length and zero-padded bytes of every window."""
    sizes, data = text_bytes(pc.utf8_lower(texts))
    window_counts = 1 + np.maximum(sizes - WINDOW_BYTES + STRIDE - 1, 0) // STRIDE
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(row_indices))
        - (np.cumsum(window_counts) - window_counts)[row_indices]
    ) * STRIDE
    lengths = np.minimum(sizes[row_indices] - offsets, WINDOW_BYTES)
    sliding_windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)
    windows = sliding_windows[(np.cumsum(sizes) - sizes)[row_indices] + offsets]
    return row_indices, lengths, windows * (np.arange(WINDOW_BYTES) < lengths[:, None])
