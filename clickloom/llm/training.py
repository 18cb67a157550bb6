"""Shared training utilities for text classifiers: bounded sampling of labelled texts and numerical helpers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from clickloom.functions.columns import all_not_null, unit_hash
from clickloom.llm.batches import sanitize_text
from clickloom.plans.scratch import store
from clickloom.sources.tables import from_rows

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: row count, total bytes and bytes per text.

    Sampling is stratified: every label gets an equal share of the rows, up to the number it has, so rare labels stay
    represented. The sample depends only on IDs, labels and the seed.
    """

    max_rows: int = 10_000
    max_bytes: int = 64 * 1024**2
    max_text_bytes: int = 1024**2
    seed: int = 0

    def draw(
        self,
        docs: DataFrame,
        labels: DataFrame,
        text: str = "text",
        doc_id: str = "doc_id",
        others: Sequence[str] = (),
    ) -> DataFrame:
        """Sample documents and return ``text, label, turn`` plus the ``others`` columns; ``turn`` is a random sort key.

        ``labels`` has columns ``doc_id, label``. Duplicates and rows with a null in either column are ignored. A
        document with two different labels is an example of both. No text outside the sample is shuffled.
        """
        labels = labels.select(col(doc_id).alias("id"), "label").filter(
            all_not_null("id", "label")
        )
        counts_df = labels.groupBy("label").count()
        label_counts = counts_df.take(MAX_LABELS + 1)
        if len(label_counts) > MAX_LABELS:
            raise ValueError(
                f"a classifier can learn at most {MAX_LABELS} different labels"
            )
        labels = labels.join(
            broadcast(from_rows(docs.sparkSession, label_counts, counts_df.schema)),
            "label",
        )
        # Estimate each row's rank within its label under a random ordering. Rows ranked far beyond the
        # limit are filtered out before the shuffle.
        expected_rank = (unit_hash(["id", "label"], self.seed) * col("count")).alias(
            "turn"
        )
        candidates_df = labels.select("id", "label", expected_rank).filter(
            col("turn") < 2 * self.max_rows + 100
        )
        selected_df = candidates_df.orderBy("turn").limit(self.max_rows).distinct()

        texts_df = docs.select(
            col(doc_id).alias("id"), col(text).alias("text"), *others
        )
        sample_df = texts_df.join(broadcast(selected_df), "id").select(
            sanitize_text("text").alias("text"), "label", "turn", *others
        )
        sample_df = sample_df.filter(
            octet_length("text") <= self.max_text_bytes
        ).distinct()
        sample_df = store(
            sample_df.coalesce(docs.sparkSession.sparkContext.defaultParallelism),
            "training-sample",
        )
        rank_stats = (
            sample_df.groupBy("turn")
            .agg(count("*"), F.sum(octet_length("text")))
            .collect()
        )
        expected_rank, row_counts, byte_counts = (
            np.array(sorted(rank_stats), np.float64).reshape(-1, 3).T
        )
        eligible_ranks = expected_rank[
            (row_counts.cumsum() <= self.max_rows)
            & (byte_counts.cumsum() <= self.max_bytes)
        ]
        return sample_df.filter(col("turn") <= float(eligible_ranks.max(initial=-1)))


class Adam:
    """Adam optimizer (Kingma and Ba) with in-place updates and linear learning rate decay to zero over ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        learning_rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a random batch of row indices for each step, or nothing if there are no rows."""
    for _ in range(steps if num_rows else 0):
        yield rng.choice(num_rows, min(batch_size, num_rows), replace=False)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def binary_labels(labels: DataFrame) -> DataFrame:
    """Keep rows whose ``label`` is 0, 1 or a boolean, and cast the label to an integer."""
    label = col("label").try_cast("double")
    return labels.filter(label.isin(0, 1)).withColumn("label", label.cast("int"))
