import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.piece_model import PieceModel
from clickloom.llm.sentence_pieces import SentencePieces, best_path
from tests.llm.corpus import generate_text
from tests.support import assert_rows, data_dir, collect_sorted_rows

FRAGMENTS = [
    "a",
    "aaaaaaaaa",
    "the",
    "ation",
    " ",
    " " * 21,
    "\n",
    "=" * 19,
    "-",
    "é",
    "中文",
    "🦩",
    "<s>",
    "▁",
    "12",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieces.load().model


def make_unigram_model() -> PieceModel:
    """Build a hand-serialized unigram model covering every string of up to four characters from a, b and space."""

    def serialize_piece(text, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    vocab = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("ab▁", repeat=length)
    ]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text, -rng.randrange(1, 4096) / 256, 1) for text in vocab
    ]
    unigram_with_byte_fallback = bytes.fromhex("1205 1801 980201")
    return PieceModel(b"".join(pieces) + unigram_with_byte_fallback)


def run_local_scan(model, text, chunk_chars):
    """Run the chunked tokenization scan without Spark and return the token ids."""
    [chunk_batch] = SentencePieces(model, chunk_chars)._cut(
        [pa.record_batch([["document"], [text]], ["document", "text"])]
    )
    chunks = [
        (row["window"], row["start"], row["stop"]) for row in chunk_batch.to_pylist()
    ]
    path = best_path([model.transfer_matrix(*chunk) for chunk in chunks])
    return [
        token_id
        for chunk, states in zip(chunks, pairwise(path))
        for token_id in model.backtrace(*chunk, *states).tolist()
    ]


@pytest.mark.parametrize("length", range(1, 8))
def test_best_path_matches_brute_force(length):
    rng = np.random.default_rng(length)
    state_counts = [1, *rng.integers(1, 4, length - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]
    paths = product(*map(range, state_counts))
    expected = max(
        paths,
        key=lambda path: sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(path))
        ),
    )
    assert best_path(matrices) == list(expected)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 9)),
        min_size=12,
        max_size=25,
    )
)
def test_scan_matches_full_text_encoding_regardless_of_chunk_boundaries(model, parts):
    text = "".join(fragment * repeats for fragment, repeats in parts).ljust(71, "x")
    assert run_local_scan(model, text, 70) == model.processor.encode(text)


def test_scan_finds_optimal_unigram_segmentation():
    unigram = make_unigram_model()
    rng = random.Random(1)
    for _ in range(30):
        text = "".join(rng.choices("ab ø", [20, 20, 8, 1], k=300))
        actual_ids = run_local_scan(unigram, text, 20)
        expected_ids = unigram.processor.encode(text)
        assert unigram.processor.decode(actual_ids) == unigram.processor.decode(
            expected_ids
        )
        assert sum(unigram.processor.get_score(actual_ids)) == sum(
            unigram.processor.get_score(expected_ids)
        )
    assert run_local_scan(unigram, " " * 300, 20) == []


def test_decoding_matches_sentencepiece(model):
    rng = random.Random(2)
    id_lists = [
        rng.choices([0, 1, 2, 13, 35, 259, 264, 28705, rng.randrange(259, 32000)], k=4)
        for _ in range(2000)
    ]
    assert model.decode(pa.array(id_lists)).to_pylist() == model.processor.decode(
        id_lists
    )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, model):
    docs = collect_sorted_rows(
        queries.read_corpus(spark, data_dir()).select("doc_id", "text")
    )
    assert max(len(text) for _, text in docs) > SentencePieces(model).chunk_chars
    expected = [(doc_id, model.processor.encode(text), True) for doc_id, text in docs]
    assert_rows(
        queries.piece_ids(spark, data_dir()).select("doc_id", "ids", "round_trip"),
        expected,
    )


def test_edge_case_rows(texts, model):
    long_text = generate_text(0, 30_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, " a\0 "),
        (4, long_text),
        (4, long_text),
        (4, long_text[::-1]),
        (None, long_text),
        (5, "a" * 5001),
    ]
    rows += [(6, "é" * 1000), (7, "é" * 1001), (8, "🦩" * 1500), (9, " " * 2500)]
    tokenizer = SentencePieces(model, chunk_chars=1000)
    docs = texts(rows).withColumn("ids", lit("replaced"))
    encoded_df = tokenizer.encode(docs)
    assert encoded_df.columns == docs.columns
    expected = [
        (doc_id, model.processor.encode(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_rows(encoded_df.select("doc_id", "ids", tokenizer.decode("ids")), expected)


def test_edge_case_token_ids_and_empty_table(table, texts, model):
    tokenizer = SentencePieces(model)
    ids_df = table(
        "n int, ids array<int>",
        enumerate([None, [], [264, None], [32000], [-1], [1, 264, 200, 2]]),
    )
    assert_rows(
        ids_df.select("n", tokenizer.decode("ids")),
        enumerate([None, "", None, None, None, "a\ufffd"]),
    )
    assert tokenizer.encode(texts([])).isEmpty()


def test_round_trip_check_detects_mismatches_in_short_and_long_texts(texts):
    tokenizer = SentencePieces(SentencePieces.load().model, chunk_chars=200)
    # U+2581 is SentencePiece's whitespace marker, so it decodes to a space and does not round-trip.
    strings = [
        None,
        "",
        "short ü 😀",
        generate_text(0, 200),
        "short\u2581one",
        generate_text(1, 200) + "\u2581one",
    ]
    docs = texts(enumerate(strings)).withColumns(
        {"same": lit("replaced"), "restored": lit("kept")}
    )
    encoded_df = tokenizer.encode(docs, check="same")
    assert encoded_df.columns == [*docs.columns, "ids"]
    assert_rows(
        encoded_df.select("doc_id", "same", "restored"),
        [(i, i < 4, "kept") for i in range(len(strings))],
    )
