import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.__main__ import main
from clickloom.llm.token_counts import SegmentTree, TokenCounter
from tests.llm.corpus import generate_text
from tests.support import assert_rows, data_dir, collect_sorted_rows

EDIT_SCHEMA = "doc_id bigint, seq int, start int, removed int, inserted string"
FRAGMENTS = ["the", "  ", "'s", "re", "ll", "12", *"a \n\t'.!é中。😀\xa0\x1c"]
edge_case_text = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that uses Hugging Face ``tokenizers`` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def tiny_leaves():
    return TokenCounter(TokenCounter.load().ranks, leaf_chars=2)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=edge_case_text,
    edits=st.lists(
        st.tuples(st.integers(0, 70), st.integers(0, 20), edge_case_text), max_size=6
    ),
)
def test_counts_match_reference_after_arbitrary_edits(count, tiny_leaves, text, edits):
    tree = SegmentTree.over(*tiny_leaves._leaves(text))
    doc = {
        "text": text,
        "n_tokens": tree.tokens[1],
        "char_sums": tree.chars,
        "token_sums": tree.tokens,
    }
    doc |= {"token_change": 0, "encoded_chars": 0}
    assert doc["n_tokens"] == count(text)
    for start, removed, inserted in edits:
        tiny_leaves._edit(doc, start, removed, inserted)
        text = text[:start] + inserted + text[start + removed :]
        assert (doc["text"], doc["char_sums"][1], doc["n_tokens"]) == (
            text,
            len(text),
            count(text),
        )


def test_handles_very_long_pre_tokens(count, tiny_leaves):
    text = "x" + "\n" * 1_100_001 + " word" + "a" * 100_000 + " " * 20
    assert sum(tiny_leaves._leaves(text)[1]) == count(text)


def test_cli_builds_token_index_for_corpus(spark, count, tmp_path):
    main(
        ["token-index", "--data", data_dir("sf0.001"), "--output", f"{tmp_path}/index"]
    )
    docs = queries.read_corpus(spark, data_dir("sf0.001"))
    expected = [
        (doc_id, count(text))
        for doc_id, text in collect_sorted_rows(docs.select("doc_id", "text"))
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/index").select("doc_id", "n_tokens"), expected
    )


def test_saved_index_applies_successive_edit_batches_incrementally(
    spark, table, texts, count, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, counter, text = (
        random.Random(0),
        TokenCounter.load(),
        generate_text(0, 100_000),
    )
    index_df = counter.build_index(texts([(1, text)]))
    for batch_id in range(2):
        index_df.write.parquet(f"{tmp_path}/{batch_id}")
        edits = [
            (1, seq, rng.randrange(len(text)), rng.randrange(9), generate_text(seq, 2))
            for seq in range(30)
        ]
        index_df = counter.apply_edits(
            spark.read.parquet(f"{tmp_path}/{batch_id}"),
            table(EDIT_SCHEMA, edits[::-1]),
        )
        previous_count = count(text)
        for _, _, start, removed, inserted in edits:
            text = text[:start] + inserted + text[start + removed :]
        row = index_df.first()
        assert (row.text, row.n_tokens, row.token_change) == (
            text,
            count(text),
            count(text) - previous_count,
        )
        assert row.encoded_chars < 30 * 3 * counter.leaf_chars < len(text) / 20


def test_edge_case_documents_and_edits(table, texts, count):
    docs = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    docs += [(4, "<|endoftext|>"), (5, "gone"), (6, "x")]
    edits = [
        (1, 0, 99, None, "from nothing"),
        (3, 0, 0, 0, "b "),
        (3, 0, 0, 0, "a "),
        (3, 0, 0, 0, "a "),
        (None, 0, 0, 9, ""),
        (4, 0, None, 9, ""),
        (77, 0, 0, 0, "no such document"),
        (5, None, -2, 2**31 - 1, None),
        (6, 0, 1, -5, "y"),
    ]
    counter = TokenCounter.load()
    edited_df = counter.apply_edits(
        counter.build_index(texts(docs)), table(EDIT_SCHEMA, edits)
    )
    expected_texts = [
        "from nothing",
        "",
        "b a a twice",
        "b a a twice",
        "no id",
        "<|endoftext|>",
        "",
        "xy",
    ]
    expected = [
        (doc_id, text, count(text)) for (doc_id, _), text in zip(docs, expected_texts)
    ]
    assert_rows(edited_df.select("doc_id", "text", "n_tokens"), expected)


def test_empty_tables(table, texts):
    counter = TokenCounter.load()
    assert counter.apply_edits(
        counter.build_index(texts([])), table(EDIT_SCHEMA, [(1, 0, 0, 0, "a")])
    ).isEmpty()
    assert (
        counter.apply_edits(
            counter.build_index(texts([(1, "a b")])), table(EDIT_SCHEMA, [])
        )
        .first()
        .n_tokens
        == 2
    )
