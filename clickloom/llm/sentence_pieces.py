"""SentencePiece encoding and decoding, with long documents distributed across tasks.

A multi-chunk document is encoded with a parallel scan in the max-plus semiring:

1. Normalise the text, split it at fixed offsets regardless of content, and repartition the chunks across the cluster.
2. Compute each chunk's transfer matrix between the states at its two boundaries; see ``piece_model``.
3. Multiply the matrices pairwise in a tree reduction, then run a down-sweep to resolve the state at every boundary.
   Only these small matrices are collected into a single task.
4. Backtrace each chunk independently between its two states, and concatenate the ids in order.

A single-chunk document has no internal boundaries, so it only needs the backtrace and is not shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    endswith,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.functions.columns import ColumnOrName
from clickloom.llm.batches import apply_text_udf, sanitize_text, slices
from clickloom.llm.piece_model import PieceModel
from clickloom.llm.vocabularies import read_vocabulary

CHUNK_KEY = ("document", "chunk")
# The chunk text plus enough context to cover its boundary pieces, and the chunk's offsets within that window.
CHUNK_TEXT_COLUMNS = ("window", "start", "stop")
CHUNK_SCHEMA = "document string not null, chunk long not null, window string, start long, stop long"
STATE_SCHEMA = "document string, chunk long, entry long, exit long"


@dataclass(frozen=True)
class SentencePieces:
    """Tokeniser for a BPE or unigram model with byte fallback. Chunks have at most ``chunk_chars`` characters."""

    model: PieceModel
    chunk_chars: int = 16_384

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", folder: str | None = None
    ) -> "SentencePieces":
        return cls(PieceModel(read_vocabulary(name, folder)))

    def __post_init__(self) -> None:
        processor = self.model.processor
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("the model needs byte fallback")
        if self.chunk_chars <= 4 * self.model.longest_piece:
            raise ValueError(
                "a chunk must be more than four times as long as the longest piece"
            )

    def encode(
        self,
        docs: DataFrame,
        text: str = "text",
        doc_id: str = "doc_id",
        name: str = "ids",
        check: str | None = None,
    ) -> DataFrame:
        """Add each row's piece ids as the column ``name``, replacing any existing column with that name.

        The ids match SentencePiece's output for the whole text, without BOS or EOS tokens, except that a unigram model
        may break ties between segmentations differently. Null or empty text yields no ids. Each input row is returned
        once. ``doc_id`` only salts the shuffle key for duplicate long texts, so it may be null or non-unique.

        ``check`` names an optional column that flags whether the ids decode to the original text, with null treated as
        empty. This is cheaper than calling :meth:`decode` later, as most ids are decoded by the worker that made them.
        """
        model = self.model

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids = model.encode(
                [model.processor.normalize(raw_text) for raw_text in texts.to_pylist()]
            )
            round_trip = (
                pc.equal(model.decode(ids), texts)
                if check
                else pa.nulls(len(texts), pa.bool_())
            )
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "restored"])

        rows = docs.select(struct("*").alias("row"))
        row = col("row")
        # Check the byte length first: it is O(1), whereas counting characters scans the string.
        is_long = (octet_length(row[text]) > self.chunk_chars) & (
            length(row[text]) > self.chunk_chars
        )
        is_long = coalesce(is_long, lit(False))
        encoded_col = apply_text_udf(
            encode_batch, "ids array<int>, restored boolean", row[text]
        )
        short_docs = (
            rows.filter(~is_long)
            .select(row, encoded_col.alias("found"))
            .select(row, "found.*")
        )

        # The join key ends with the text's digest, so the round-trip check does not need to shuffle the text.
        doc_key = concat(
            F.hex(xxhash64(row[doc_id])), sha2(sanitize_text(row[text]), 256)
        )
        round_trip = endswith("document", sha2(self.decode("ids"), 256))
        long_docs = rows.filter(is_long).withColumn("document", doc_key)
        long_ids = self._scan(
            long_docs.select("document", sanitize_text(row[text]).alias("text"))
        )
        encoded = short_docs.union(
            long_docs.join(long_ids.hint("merge"), "document").select(
                row, "ids", round_trip
            )
        )

        result = row.withField(name, col("ids"))
        if check:
            result = result.withField(check, col("restored"))
        return encoded.select(result.alias("row")).select("row.*")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an id array to text, returning null if it is null or contains a null or out-of-range id.

        Invalid UTF-8 bytes become U+FFFD. For a model without normalisation, decoding is lossless, except that a
        literal U+2581 (SentencePiece's whitespace marker) decodes to a space.
        """
        model = self.model

        @arrow_udf("string")
        def decode_ids(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    model.decode(batch[part])
                    for part in slices(pc.list_value_length(batch))
                ]
            )

        return decode_ids(ids)

    def _scan(self, documents: DataFrame) -> DataFrame:
        """Encode each distinct ``document, text`` row with the parallel scan, returning ``document, ids``."""
        model = self.model

        @arrow_udf("array<array<double>>")
        def transfer_matrix(*columns: pa.Array) -> pa.Array:
            matrices = [
                model.transfer_matrix(*chunk).tolist() for chunk in _iter_rows(columns)
            ]
            return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

        @arrow_udf("array<int>")
        def backtrace(*columns: pa.Array) -> pa.Array:
            return pa.array(
                [model.backtrace(*chunk) for chunk in _iter_rows(columns)],
                pa.list_(pa.int32()),
            )

        chunks = (
            documents.mapInArrow(self._cut, CHUNK_SCHEMA)
            .repartition(*CHUNK_KEY)
            .dropDuplicates(list(CHUNK_KEY))
        )
        matrices = chunks.select(
            *CHUNK_KEY, transfer_matrix(*CHUNK_TEXT_COLUMNS).alias("matrix")
        )
        states = matrices.groupBy("document").applyInArrow(_states, STATE_SCHEMA)
        encoded = chunks.join(states.hint("merge"), list(CHUNK_KEY)).select(
            "document",
            struct(
                "chunk", backtrace(*CHUNK_TEXT_COLUMNS, "entry", "exit").alias("ids")
            ).alias("part"),
        )
        return encoded.groupBy("document").agg(
            flatten(sort_array(collect_list("part"))["ids"]).alias("ids")
        )

    def _cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = self.model.longest_piece
        for batch in batches:
            for doc_key, text in _iter_rows(batch.columns):
                text = self.model.processor.normalize(text)
                n_chunks = len(text) // self.chunk_chars + 1
                chunks = []
                for index, (start, stop) in enumerate(
                    pairwise(len(text) * i // n_chunks for i in range(n_chunks + 1))
                ):
                    offset = max(start - overlap, 0)
                    chunks.append(
                        (
                            doc_key,
                            index,
                            text[offset : stop + overlap],
                            start - offset,
                            stop - offset,
                        )
                    )
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*chunks)],
                    [*CHUNK_KEY, *CHUNK_TEXT_COLUMNS],
                )


def best_path(
    matrices: list[np.ndarray], start_state: int = 0, end_state: int = 0
) -> list[int]:
    """Return the ``len(matrices) + 1`` states on the highest-scoring path from ``start_state`` to ``end_state``."""
    if len(matrices) == 1:
        return [start_state, end_state]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right[None, :, :]).max(1) for left, right in pairs]
    coarse_path = best_path(
        products + matrices[2 * len(pairs) :], start_state, end_state
    )
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(coarse_path)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + coarse_path[len(pairs) :]


def _states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    path = best_path([np.array(matrix.as_py()) for matrix in chunks["matrix"]])
    return (
        chunks.select(CHUNK_KEY)
        .append_column("entry", [path[:-1]])
        .append_column("exit", [path[1:]])
    )


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[list]:
    return ([cell.as_py() for cell in row] for row in zip(*columns))
