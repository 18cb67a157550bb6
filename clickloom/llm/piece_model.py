"""SentencePiece model wrapper that lets tasks encode whole texts or individual chunks independently.

In any segmentation, exactly one piece covers the character before a chunk boundary. That piece is the boundary's
*state*. A chunk's *transfer matrix* scores the path from each of its entry states to each of its exit states:

- For a unigram model, the score is the total score of the best segmentation between the two states.
- A BPE segmentation is the only one in which every pair of adjacent pieces encodes to itself (Berglund and van der
  Merwe, "Formalizing BPE Tokenization", 2023), so a path with a transition that violates this scores negative infinity.

The best path through the matrices therefore yields the same pieces as encoding the whole text.
"""

from array import array
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from clickloom.llm.batches import text_bytes

# SentencePiece's whitespace marker.
SPACE = "▁"
# Protobuf bytes appended to a model to disable its normaliser's character map, dummy prefix and whitespace collapsing.
NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
# Each task caches the ids of the first words it sees, up to this many bytes of text.
MAX_CACHED_BYTES = 1_000_000

# Start and end offsets of a piece in a text.
Span = tuple[int, int]


class PieceModel:
    """A parsed ``.model`` file and the lookup tables derived from it."""

    def __init__(self, proto: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=proto)
        self._raw = SentencePieceProcessor(model_proto=proto + NO_NORMALISATION)
        ids = list(range(len(model)))
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        self._pieces = {
            model.id_to_piece(i): i
            for i in ids
            if not any(is_special(i) for is_special in special)
        }
        self.longest_piece = max(map(len, self._pieces))
        self._joined_pairs = {
            left + right for piece in self._pieces for left, right in pairwise(piece)
        }
        self._splits_at_words = not any(
            left != SPACE and right == SPACE for left, right in self._joined_pairs
        )
        self._is_bpe = not _is_unigram(model)
        # Byte tokens score below all other pieces because they are only a fallback when no piece matches.
        self._scores = np.where(
            model.is_byte(ids), min(model.get_score(ids)) - 10, model.get_score(ids)
        )
        self._surfaces = pa.array(map(self._surface, ids), pa.binary())
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, normalised: list[str]) -> pa.ListArray:
        """Encode normalised texts to ids. If no piece spans a word boundary, each distinct word is encoded once."""
        texts = pa.array(normalised, pa.large_string())
        words, text_offsets = (
            _split_words(texts)
            if self._splits_at_words
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
        sizes, packed = text_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = np.append(0, np.cumsum(sizes))[text_offsets] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), packed.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text, returning null for a list that is null or contains a null or out-of-range id."""
        values = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (values >= 0) & (values < len(self._surfaces))
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        surfaces = self._surfaces.take(pa.array(values, mask=~is_valid))
        surface_lists = pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), surfaces, mask=ids.is_null()
        )
        texts = []
        for data, start, end in zip(
            pc.binary_join(surface_lists, b"").to_pylist(), np.append(0, ends), ends
        ):
            if data:
                # Decode the first piece separately to strip any dummy prefix space added by the model.
                first_id = next(
                    int(i)
                    for i in values[start:end]
                    if not self.processor.is_control(int(i))
                )
                if not self.processor.is_byte(first_id):
                    data = (
                        self.processor.decode([first_id]).encode()
                        + data[len(self._surfaces[first_id].as_py()) :]
                    )
            texts.append(None if data is None else data.decode(errors="replace"))
        return pa.array(texts, pa.string())

    def transfer_matrix(self, text: str, start: int, stop: int) -> np.ndarray:
        """Compute the transfer matrix for the chunk ``text[start:stop]``.

        ``text`` must include ``longest_piece`` characters of context on each side, where available.
        """
        if not text:
            return np.zeros((1, 1))
        entries = self._states(text, start)
        exits = self._states(text, stop)
        inner = range(
            max(end for _, end in entries) + 1, min(begin for begin, _ in exits)
        )
        first, last = (
            next((pos for pos in scan if self._is_break(text, pos)), None)
            for scan in (inner, inner[::-1])
        )
        if first is None:
            return self._ways(text, entries, exits)
        # All paths share the segment between the first and last split points. It only adds a constant, so skip it.
        return self._ways(text, entries, [(first, first)]) + self._ways(
            text, [(last, last)], exits
        )

    def backtrace(
        self, text: str, start: int, stop: int, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the ids from a chunk's entry state (exclusive) to its exit state (inclusive)."""
        (_, entry_end), (begin, end) = (
            self._states(text, start)[entry_state],
            self._states(text, stop)[exit_state],
        )
        inner_ids = self.encode([text[entry_end:begin]]).flatten().to_numpy()
        return np.append(
            inner_ids, np.array(self._ids_of_piece(text[begin:end]), np.int32)
        )

    def _states(self, text: str, pos: int) -> list[Span]:
        """List the piece spans that can cover the character before ``pos``.

        The start and end of a document each have a single, empty state.
        """
        if pos in (0, len(text)):
            return [(pos, pos)]
        starts = range(max(pos - self.longest_piece, 0), pos)
        spans = (
            (start, end)
            for start in starts
            for end in range(pos, min(start + self.longest_piece, len(text)) + 1)
        )
        return [
            (start, end)
            for start, end in spans
            if end == start + 1 or text[start:end] in self._pieces
        ]

    def _ways(self, text: str, entries: list[Span], exits: list[Span]) -> np.ndarray:
        """Score the path from each entry state (exclusive) to each exit state (inclusive)."""

        @cache
        def score_segment(segment: str) -> tuple[str, float, str]:
            ids = self._raw.encode(segment)
            return (
                self._piece(ids[0], segment[0]),
                float(self._scores[ids].sum()),
                self._piece(ids[-1], segment[-1]),
            )

        @cache
        def score_transition(left: str, right: str) -> float:
            return (
                -np.inf if self._is_bpe and not self._stay_apart(left, right) else 0.0
            )

        scores = np.empty((len(entries), len(exits)))
        for (row, (begin, start)), (col, (stop, end)) in product(
            enumerate(entries), enumerate(exits)
        ):
            first, score, last = score_segment(text[start:stop])
            scores[row, col] = (
                score_transition(text[begin:start], first)
                + score
                + score_transition(last, text[stop:end])
            )
        return scores + [
            self._scores[self._ids_of_piece(text[stop:end])].sum()
            for stop, end in exits
        ]

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._raw.encode(left + right) == self._ids_of_piece(
            left
        ) + self._ids_of_piece(right)

    def _piece(self, piece_id: int, edge_char: str) -> str:
        """Return the text of a segment's first or last piece, using ``edge_char`` for byte tokens."""
        return (
            edge_char
            if self.processor.is_byte(piece_id)
            else self.processor.id_to_piece(piece_id)
        )

    def _ids_of_piece(self, piece: str) -> list[int]:
        return (
            [self._pieces[piece]] if piece in self._pieces else self._raw.encode(piece)
        )

    def _is_break(self, text: str, position: int) -> bool:
        return text[position - 1 : position + 1] not in self._joined_pairs

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as packed int32 bytes."""
        words = words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._cache.get, words)), pa.large_binary())
        misses = words[cached.is_null().to_numpy(zero_copy_only=False)].tolist()
        packed = [
            array("i", ids).tobytes()
            for ids in self._raw.encode([w.decode() for w in misses], num_threads=1)
        ]
        if self._cached_bytes < MAX_CACHED_BYTES:
            self._cache.update(zip(misses, packed))
            self._cached_bytes += sum(map(len, misses))
        return pc.replace_with_mask(
            cached, cached.is_null(), pa.array(packed, pa.large_binary())
        )

    def _surface(self, piece_id: int) -> bytes:
        """Return the surface form of a piece as bytes."""
        piece = self.processor.id_to_piece(piece_id)
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return (
            piece.replace(SPACE, " ")
            if piece in self._pieces
            else self.processor.decode([piece_id])
        ).encode()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with its leading spaces, and each text's offset into that array."""
    sizes, data = text_bytes(texts)
    first, second, third = SPACE.encode()
    is_start = np.zeros(len(data) + 3, bool)
    is_start[: max(len(data) - 2, 0)] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_start[3:] &= ~is_start[:-3]
    text_offsets = np.append(0, np.cumsum(sizes))
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
