"""Count BPE tokens and update the counts incrementally as documents are edited.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, so counts are additive across
pre-token boundaries. The index stores a segment tree per document: each leaf is a short sequence of pre-tokens, and
each node holds the character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those leaves, and updates their ancestors.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.functions.columns import all_not_null
from clickloom.llm.batches import apply_text_udf, sanitize_text, slices
from clickloom.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Character pairs that always span a pre-token boundary, regardless of context.
SAFE_SPLIT_PATTERN = re.compile(r"\S[ \t\r\n]|[^\W_][!-/:-@，。、]")
# A long whitespace run. If text follows, all but its last character form one pre-token.
LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{10,}")
LONG_LEAF_CHARS = 100_000


class SegmentTree:
    """Sums of ``chars`` and ``tokens`` in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars = chars
        self.tokens = tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        width = 1 << max(len(chars) - 1, 0).bit_length()
        heaps = [
            [0] * width + leaves + [0] * (width - len(leaves))
            for leaves in (chars, tokens)
        ]
        for heap in heaps:
            for node in range(width - 1, 0, -1):
                heap[node] = heap[2 * node] + heap[2 * node + 1]
        return cls(*heaps)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> "SegmentTree":
        """Replace leaves ``first`` through ``last`` in place, or return a rebuilt tree if the new leaves do not fit."""
        capacity = last - first + 1
        if len(chars) > capacity:
            used = [
                node for node in range(self.width, 2 * self.width) if self.chars[node]
            ]
            before = [n for n in used if n < self.width + first]
            after = [n for n in used if n > self.width + last]
            parts = ((self.chars, chars), (self.tokens, tokens))
            return self.over(
                *(
                    [old[n] for n in before] + new + [old[n] for n in after]
                    for old, new in parts
                )
            )
        for heap, leaves in ((self.chars, chars), (self.tokens, tokens)):
            for node, value in enumerate(
                leaves + [0] * (capacity - len(leaves)), self.width + first
            ):
                delta = value - heap[node]
                while node:
                    heap[node] += delta
                    node //= 2
        return self


@dataclass(frozen=True)
class TokenCounter:
    """Incremental BPE token counter.

    ``ranks`` holds the contents of a tiktoken rank file. Special tokens are encoded as ordinary text.
    """

    ranks: bytes
    leaf_chars: int = 256

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "TokenCounter":
        return cls(read_vocabulary(name, directory))

    def build_index(
        self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Return ``doc_id, text, n_tokens, char_sums, token_sums`` for each row, without a shuffle.

        Null text becomes an empty string with 0 tokens. IDs may be null or duplicated.
        """

        def build_trees(texts: pa.Array) -> pa.StructArray:
            trees = [
                SegmentTree.over(*self._leaves(doc_text))
                for doc_text in texts.to_pylist()
            ]
            heaps = [[tree.chars for tree in trees], [tree.tokens for tree in trees]]
            arrays = [pa.array(sums, pa.list_(pa.int32())) for sums in heaps]
            return pa.StructArray.from_arrays(arrays, ["char_sums", "token_sums"])

        tree_col = apply_text_udf(
            build_trees, "char_sums array<int>, token_sums array<int>", text
        ).alias("tree")
        index_df = docs.select(
            col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"), tree_col
        )
        return index_df.select(
            "doc_id",
            "text",
            col("tree.token_sums")[1].cast("long").alias("n_tokens"),
            "tree.*",
        )

    def apply_edits(self, index_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        """Apply edits to the index, adding each row's ``token_change`` and ``encoded_chars`` (characters re-encoded).

        ``edits_df`` has columns ``doc_id, seq, start, removed, inserted``. Each edit replaces ``removed`` characters
        with ``inserted`` at ``start``, a zero-based offset into the text after all edits with a lower ``seq``. Ties in
        ``seq`` are broken by the other columns, and edits are not deduplicated. Ranges are clamped to the text.

        A null ``removed`` counts as 0 and a null ``inserted`` as an empty string. Edits with a null ``start`` or no
        matching document are ignored. If several documents share an ID, its edits apply to all of them. Edits are
        streamed rather than collected per document.
        """
        docs_df = index_df.select(
            "doc_id", "text", "n_tokens", "char_sums", "token_sums"
        )
        docs_df = docs_df.withColumns(
            {name: lit(0).cast("long") for name in ("token_change", "encoded_chars")}
        )
        removed = greatest("removed", lit(0)).alias("removed")
        edit = struct(
            "seq", "start", removed, sanitize_text("inserted").alias("inserted")
        ).alias("edit")
        valid_edits_df = edits_df.where(all_not_null("doc_id", "start")).select(
            "doc_id", edit
        )
        merged_df = docs_df.unionByName(valid_edits_df, allowMissingColumns=True)
        # Documents with a null ID have no edits, so partition them by text hash to avoid skew.
        partition_keys = ["doc_id", when(isnull("doc_id"), xxhash64("text"))]
        schema = merged_df.drop("edit").schema
        arrow_schema = to_arrow_schema(schema)

        def edit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for completed_docs in self._merge(batches):
                yield pa.RecordBatch.from_pylist(completed_docs, arrow_schema)

        return (
            merged_df.repartition(*partition_keys)
            .sortWithinPartitions("doc_id", "edit")
            .mapInArrow(edit_partition, schema)
        )

    def _merge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        """Apply edits and yield lists of documents. Rows must be grouped by ID, with documents before their edits."""
        current_docs = []
        for batch in batches:
            for row_slice in slices(pc.binary_length(batch["text"])):
                completed_docs = []
                for row in batch[row_slice].to_pylist():
                    if current_docs and (
                        row["doc_id"] is None
                        or row["doc_id"] != current_docs[0]["doc_id"]
                    ):
                        completed_docs += current_docs
                        current_docs = []
                    if edit := row["edit"]:
                        for doc in current_docs:
                            self._edit(
                                doc, edit["start"], edit["removed"], edit["inserted"]
                            )
                    else:
                        current_docs.append(row)
                yield completed_docs
        yield current_docs

    def _edit(self, doc: dict, start: int, removed: int, inserted: str) -> None:
        text = doc["text"]
        tree = SegmentTree(doc["char_sums"], doc["token_sums"])
        start, stop = (
            min(max(position, 0), len(text)) for position in (start, start + removed)
        )
        # Include one character of context on each side so the region's boundaries remain safe split points.
        first, first_offset = tree.locate(start - 1)
        last, last_offset = tree.locate(min(stop, len(text) - 1))
        region = (
            text[first_offset:start]
            + inserted
            + text[stop : last_offset + tree.chars[tree.width + last]]
        )
        tree = tree.replace(first, last, *self._leaves(region))
        doc["token_change"] += tree.tokens[1] - doc["n_tokens"]
        doc["encoded_chars"] += len(region)
        doc["text"] = text[:start] + inserted + text[stop:]
        doc.update(
            n_tokens=tree.tokens[1], char_sums=tree.chars, token_sums=tree.tokens
        )

    def _leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Split text into leaves and return their character and token counts.

        The last leaf may be twice the target length, so most edits do not add a leaf.
        """
        leaves, start = [], 0
        while len(text) - start > 2 * self.leaf_chars and (
            match := SAFE_SPLIT_PATTERN.search(text, start + self.leaf_chars)
        ):
            leaves.append(text[start : match.start() + 1])
            start = match.start() + 1
        leaves.append(text[start:])
        return [len(leaf) for leaf in leaves], [self._count(leaf) for leaf in leaves]

    def _count(self, leaf: str) -> int:
        if len(leaf) < LONG_LEAF_CHARS:
            return len(self._encode(leaf))
        # The tokenizer's regex overflows the stack on a million whitespace characters, unless they end the input.
        splits = [
            match.end() - 1
            for match in LONG_WHITESPACE_PATTERN.finditer(leaf)
            if match.end() < len(leaf)
        ]
        return sum(
            len(self._encode(leaf[start:stop]))
            for start, stop in pairwise([0, *splits, len(leaf)])
        )

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
