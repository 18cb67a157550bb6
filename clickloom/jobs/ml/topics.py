"""Latent Dirichlet allocation (LDA) for a vocabulary of any size.

Spark's built-in LDA collects the word-topic matrix on one machine to score documents, and that matrix grows with
the corpus. This implementation keeps it distributed. Documents are partitioned into blocks and words into shards.
Each iteration takes two shuffles: blocks compute their word-topic counts and send them to the shards, then shards
sum the counts and send them back to the blocks that use those words. The updates are expectation-maximisation (EM)
on smoothed counts (Asuncion et al., "On Smoothing and Inference for Topic Models", 2009).

Only the matrix is carried between iterations, so disk usage does not grow with the iteration count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p, posexplode, sequence, size, transform

from clickloom.functions.columns import unit_hash
from clickloom.jobs.ml.arrays import (
    compress_array,
    to_single_row_list_array,
    to_list_array,
    to_matrix,
    decompress_array,
)
from clickloom.jobs.ml.samples import SEED
from clickloom.plans.scratch import WorkingTables, eager_shuffle_cleanup, store

ENTRIES_PER_BLOCK = 4_000_000
WORDS_PER_SHARD = 50_000
ITERATIONS_PER_CHECKPOINT = 5
# Documents of similar length are padded into batches of about this many entries, sized to fit the CPU cache.
ENTRIES_PER_PADDED_BATCH = 4_096

# A block's titles and the compressed arrays of a ``_DocumentBlock``.
_BLOCK_SCHEMA = "block int, titles array<string>, own_words binary, words binary, occurrences binary, lengths binary"
# A shard's compressed slice of the word-topic matrix, the blocks that use it, and their compressed word indices.
_SHARD_SCHEMA = "sums binary, blocks array<int>, words array<binary>"
# A message between a block and a shard for the words they share: delta-encoded word indices and float32
# word-topic counts, both compressed.
_MESSAGE_SCHEMA = "block int, shard int, words binary, counts binary"
# Sentinel word index for the per-topic totals, which are sent with the word counts. Sorts before all real indices.
_ALL_WORDS = -1


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters. ``refinements`` is the number of updates to each document's topic mixture per iteration.

    The smoothing defaults match the priors that Spark's EM optimiser uses for 50 topics.
    """

    topics: int = 50
    iterations: int = 10
    refinements: int = 5
    topic_smoothing: float = 1.0
    word_smoothing: float = 0.1
    seed: int = SEED


def fit_topic_mixtures(
    vectors: DataFrame, vocabulary_size: int, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit LDA on stored term vectors and return ``title, topic, weight``. Each document's weights sum to 1."""
    spark = vectors.sparkSession
    num_entries = vectors.agg(F.sum(size("entries.n"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_entries / ENTRIES_PER_BLOCK))
    num_shards = max(parallelism, math.ceil(vocabulary_size / WORDS_PER_SHARD))
    shard_shape = (vocabulary_size // num_shards + 2, settings.topics)
    load_block = partial(
        _DocumentBlock,
        settings=settings,
        vocabulary_size=vocabulary_size,
        shards=num_shards,
    )

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(num_blocks, "block").groupBy("block")

    def sum_by_shard(counts: DataFrame) -> DataFrame:
        sum_counts = partial(_sum_over_blocks, shape=shard_shape, shards=num_shards)
        return counts.repartitionById(num_shards, "shard").mapInArrow(
            sum_counts, _SHARD_SCHEMA
        )

    def apply_to_blocks(
        block_fn: Callable, blocks: DataFrame, model: DataFrame, schema: str
    ) -> DataFrame:
        messages = model.mapInArrow(
            partial(_scatter_counts_to_blocks, shape=shard_shape, shards=num_shards),
            _MESSAGE_SCHEMA,
        )
        cogrouped = group_by_block(blocks).cogroup(group_by_block(messages))
        return cogrouped.applyInArrow(
            lambda rows, block_messages: block_fn(load_block(rows), block_messages),
            schema,
        )

    def sample_topic_weights(title: Column) -> Column:
        # Exponential samples normalised to sum to 1 are uniform over the simplex (a flat Dirichlet).
        topics = sequence(lit(0), lit(settings.topics - 1))
        return transform(
            topics, lambda topic: -log1p(-unit_hash([title, topic], settings.seed))
        )

    documents = vectors.selectExpr(
        "title",
        f"pmod(hash(title), {num_blocks}) AS block",
        "entries.word_index AS words",
        "entries.n AS occurrences",
    )
    with WorkingTables(spark) as tables:
        blocks = tables.store(
            group_by_block(documents).applyInArrow(_serialize_block, _BLOCK_SCHEMA),
            "topic-blocks",
        )
        seeded_blocks = group_by_block(
            blocks.withColumn("draws", transform("titles", sample_topic_weights))
        )
        initial_counts = seeded_blocks.applyInArrow(
            lambda rows: load_block(rows).guess(), _MESSAGE_SCHEMA
        )
        model = tables.store(sum_by_shard(initial_counts), "topic-words")
        for _ in range(1, settings.iterations):
            model = tables.store(
                sum_by_shard(
                    apply_to_blocks(
                        _DocumentBlock.recount, blocks, model, _MESSAGE_SCHEMA
                    )
                ),
                "topic-words",
            )
        with eager_shuffle_cleanup(spark):
            mixtures = store(
                apply_to_blocks(
                    _DocumentBlock.mixtures,
                    blocks,
                    model,
                    "title string, weights array<double>",
                ),
                "mixtures",
            )
    return mixtures.select("title", posexplode("weights").alias("topic", "weight"))


def _serialize_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's documents into one row, which each iteration loads as a :class:`_DocumentBlock`."""
    words = rows["words"].combine_chunks()
    encoded = pa.array(
        np.append(_ALL_WORDS, words.flatten().to_numpy())
    ).dictionary_encode()
    block_vocabulary, ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "titles": to_single_row_list_array(rows["title"].combine_chunks()),
            "own_words": [compress_array(block_vocabulary)],
            "words": [
                compress_array(ranks.astype(np.int32)[encoded.indices.to_numpy()[1:]])
            ],
            "occurrences": [
                compress_array(
                    rows["occurrences"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .astype(np.float32)
                )
            ],
            "lengths": [compress_array(words.value_lengths())],
        }
    )


class _DocumentBlock:
    """A block of documents, with words encoded as indices into the block-local vocabulary ``own_words``."""

    def __init__(
        self, row: pa.Table, settings: TopicSettings, vocabulary_size: int, shards: int
    ):
        self.row = row
        self.settings = settings
        self.vocabulary_size = vocabulary_size
        self.shards = shards
        self.own_words = decompress_array(row["own_words"][0]).to_numpy()
        # Each entry is one (document, word) pair.
        self.words = decompress_array(row["words"][0]).to_numpy().astype(np.intp)
        self.occurrences = decompress_array(row["occurrences"][0]).to_numpy()
        self.lengths = decompress_array(row["lengths"][0]).to_numpy()

    def guess(self) -> pa.Table:
        """Compute initial word-topic counts from a random topic mixture for each document."""
        random_weights = to_matrix(self.row["draws"][0].values)
        return self._to_shards(
            self._sum_by_word(
                self.occurrences, random_weights / random_weights.sum(1, keepdims=True)
            )
        )

    def recount(self, model: pa.Table) -> pa.Table:
        """Compute expected word-topic counts, splitting each occurrence across topics by posterior probability."""
        word_probs = self._word_chances(model)
        return self._to_shards(
            self._sum_by_word(*self._refine(word_probs)) * word_probs
        )

    def mixtures(self, model: pa.Table) -> pa.Table:
        mixtures = self._refine(self._word_chances(model))[1]
        weights = to_list_array(mixtures / mixtures.sum(1, keepdims=True))
        return pa.table({"title": self.row["titles"][0].values, "weights": weights})

    def _word_chances(self, model: pa.Table) -> np.ndarray:
        """Return the smoothed P(word | topic) for each word in the block."""
        _, words, counts = zip(*_deserialize_messages(model))
        word_topic_counts = np.concatenate(counts)[np.argsort(np.concatenate(words))]
        smoothing = self.settings.word_smoothing
        return (word_topic_counts + smoothing) / (
            word_topic_counts[0] + smoothing * self.vocabulary_size
        )

    def _refine(self, word_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's count-to-likelihood ratio and each document's smoothed topic counts."""
        ratios = np.empty(len(self.words))
        mixtures = np.empty((len(self.lengths), self.settings.topics))
        for doc_indices, entry_indices, mask in _iter_padded_batches(self.lengths):
            batch_probs = word_probs.take(self.words[entry_indices], axis=0)
            occurrences = (self.occurrences[entry_indices] * mask)[:, :, None]
            mixture = np.ones((len(doc_indices), self.settings.topics, 1), np.float32)
            for _ in range(self.settings.refinements):
                update_factors = batch_probs.swapaxes(1, 2) @ (
                    occurrences / (batch_probs @ mixture)
                )
                mixture = self.settings.topic_smoothing + mixture * update_factors
            ratios[entry_indices[mask]] = (occurrences / (batch_probs @ mixture))[
                mask, 0
            ]
            mixtures[doc_indices] = mixture[:, :, 0]
        return ratios, mixtures

    def _sum_by_word(self, weights: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
        """Multiply each entry's weight by its document's mixture and sum by word into a word-topic matrix."""
        # Sorting bit-packed (word, position) integers is several times faster than an argsort.
        word_order = np.sort(self.words << 32 | np.arange(len(self.words))).astype(
            np.uint32
        )
        doc_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )[word_order]
        weights = weights[word_order]
        sums = np.empty((len(self.own_words), self.settings.topics), np.float32)
        for word_indices, entry_indices, mask in _iter_padded_batches(
            np.bincount(self.words)
        ):
            sums[word_indices] = (
                (weights[entry_indices] * mask)[:, None]
                @ mixtures.take(doc_indices[entry_indices], axis=0)
            )[:, 0]
        return sums

    def _to_shards(self, counts: np.ndarray) -> pa.Table:
        counts[0] = counts.sum(0, np.float64)
        word_shards = self.own_words % self.shards
        shard_order = np.argsort(word_shards, kind="stable")
        shard_ids, offsets = np.unique(word_shards[shard_order], return_index=True)
        block_id = self.row["block"][0].as_py()
        shard_groups = zip(shard_ids, np.split(shard_order, offsets[1:]))
        return _serialize_messages(
            (block_id, shard_id, self.own_words[indices], counts[indices])
            for shard_id, indices in shard_groups
        )


def _iter_padded_batches(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch runs of similar length, yielding run indices, padded entry indices per run, and a non-padding mask."""
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths)
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        run_indices, remaining = np.split(
            remaining, [ENTRIES_PER_PADDED_BATCH // (len(positions) + 1) + 1]
        )
        mask = positions < lengths[run_indices, None]
        yield run_indices, (offsets[run_indices, None] + positions) * mask, mask


def _sum_over_blocks(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int], shards: int
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum a shard's word-topic counts across all blocks and yield them as one row."""
    sums = np.zeros(shape)
    block_ids = []
    requested_words = []
    for batch in batches:
        for block_id, words, counts in _deserialize_messages(batch):
            sums[words // shards] += counts
            block_ids.append(block_id)
        requested_words += batch["words"].to_pylist()
    if block_ids:
        routing_columns = {
            "blocks": to_single_row_list_array(pa.array(block_ids, pa.int32())),
            "words": [requested_words],
        }
        yield pa.record_batch(
            {
                "sums": [compress_array(sums.astype(np.float32).ravel())],
                **routing_columns,
            }
        )


def _scatter_counts_to_blocks(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per shard and block, containing the aggregated counts for that block's words."""
    for batch in batches:
        for compressed_sums, block_ids, requested_words in zip(*batch.columns):
            sums = decompress_array(compressed_sums).to_numpy().reshape(shape)
            for block_id, compressed_words in zip(
                block_ids.as_py(), requested_words.values
            ):
                words = decompress_array(compressed_words).to_numpy().cumsum()
                yield from _serialize_messages(
                    [(block_id, words[0] % shards, words, sums[words // shards])]
                ).to_batches()


def _serialize_messages(
    messages: Iterable[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.Table:
    compressed = (
        (
            *route,
            compress_array(np.diff(words, prepend=0)),
            compress_array(counts.ravel()),
        )
        for *route, words, counts in messages
    )
    block_ids, shard_ids, words, counts = zip(*compressed)
    return pa.table(
        {
            "block": pa.array(block_ids, pa.int32()),
            "shard": pa.array(shard_ids, pa.int32()),
            "words": pa.array(words),
            "counts": pa.array(counts),
        }
    )


def _deserialize_messages(
    messages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each message's block id, word indices and word-topic counts."""
    for block_id, words, counts in zip(
        messages["block"], messages["words"], messages["counts"]
    ):
        word_indices = decompress_array(words).to_numpy().cumsum()
        yield block_id.as_py(), word_indices, decompress_array(
            counts
        ).to_numpy().reshape(len(word_indices), -1)
