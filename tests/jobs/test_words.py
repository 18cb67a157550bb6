"""Tests for the word count jobs."""

from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.jobs.words import counts, queries, recent, sql
from clickloom.sources.files import watch_lines
from clickloom.streaming.job import MicroBatch, StreamJob
from tests.support import assert_matches_sql, assert_rows, data_dir


@pytest.fixture
def deliver(spark, tmp_path):
    """``deliver(start_query, text, ...)`` writes a file to the input directory and runs a job from its checkpoint."""
    (tmp_path / "inbox").mkdir()
    file_ids = count()

    def write_and_run(start_query, text, *query_args, extension="txt", job_name="job"):
        (tmp_path / "inbox" / f"{next(file_ids)}.{extension}").write_text(text)
        job = StreamJob(spark, f"{tmp_path}/{job_name}")
        start_query(
            job,
            watch_lines(spark, f"{tmp_path}/inbox", name_pattern="*.txt"),
            *query_args,
        ).awaitTermination()
        return job

    return write_and_run


def test_recent_search_words_match_sql(spark):
    assert_matches_sql(
        queries.recent_search_words_stream(spark, data_dir()),
        sql.RECENT_SEARCH_WORDS,
        data_dir(),
    )


def test_recent_search_words_match_sql_on_edge_cases(spark, odd_log):
    def add_action_time(row):
        return row | {
            "action_time": row["ts"]
            and f"{datetime.fromtimestamp(row['ts'], UTC):%Y-%m-%d %H:%M:%S}"
        }

    input_dir = odd_log(
        "visit_actions",
        span=300,
        finish=add_action_time,
        search_keywords=[None, "", " a  a", "A b,", "é\tb"],
    )
    assert_matches_sql(
        queries.recent_search_words_stream(spark, input_dir),
        sql.RECENT_SEARCH_WORDS,
        input_dir,
    )


def test_lines_without_timestamps_are_windowed_by_arrival_time(live):
    stream = live(recent.start_recently_arrived_words, "raw_lines")
    start_time = datetime.now(UTC).timestamp()
    stream.push([{"line": "a b"}, {"line": "a"}, {"line": None}])
    stream.close()
    assert stream.delivered("counts", "word", "n") == [("a", 2)] * 3 + [("b", 1)] * 3
    assert all(
        start_time < end <= datetime.now(UTC).timestamp() + 15
        for (end,) in stream.delivered("counts", "window_end")
    )


def test_counts_are_saved_in_descending_frequency_order(spark, tmp_path):
    (tmp_path / "corpus.txt").write_bytes("b a\tb  B\r\nb é\ré b".encode())
    result = counts.count_corpus(spark, f"{tmp_path}/corpus.txt", f"{tmp_path}/counts")
    assert_rows(result, [("b", 3), ("é", 2), ("B", 1), ("a\tb", 1)])
    saved_text = "".join(
        path.read_text("utf-8") for path in sorted(tmp_path.glob("counts/*.txt"))
    )
    assert saved_text == "3\tb\n2\té\n1\tB\n1\ta\tb\n"


def test_running_totals_survive_restarts_and_ignore_non_matching_files(deliver):
    assert_rows(
        counts.read_running_counts(deliver(counts.start_running_counts, "a b a")),
        [("a", 2), ("b", 1)],
    )
    deliver(counts.start_running_counts, "a z", extension="copying")
    assert_rows(
        counts.read_running_counts(deliver(counts.start_running_counts, "a")),
        [("a", 3), ("b", 1)],
    )


def test_replayed_batch_reuses_its_output_directory(spark, deliver, tmp_path):
    prefix_and_suffix = f"{tmp_path}/words", "out"
    deliver(
        counts.start_batch_counts,
        "a b a",
        *prefix_and_suffix,
        job_name="lost-checkpoint",
    )
    deliver(counts.start_batch_counts, "", *prefix_and_suffix)
    deliver(counts.start_batch_counts, "a", *prefix_and_suffix)
    assert sorted(path.name for path in tmp_path.glob("words*")) == [
        "words-0.out",
        "words-1.out",
    ]
    assert_rows(
        counts.read_batch_counts(spark, *prefix_and_suffix), [("a", 3, 2), ("b", 1, 1)]
    )


def test_counters_are_idempotent_on_batch_retry(deliver, monkeypatch):
    deliver(counts.start_word_counters, "the The end", "the")
    original_carry = MicroBatch.carry

    def carry_and_fail(*args):
        original_carry(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MicroBatch, "carry", carry_and_fail)
        deliver(counts.start_word_counters, "the the", "the")
    job = deliver(counts.start_word_counters, "\n", "the")
    assert_rows(job.read("counters"), [(1, 3, 3), (2, 2, 5), (0, 0, 5)])
    assert_rows(counts.read_counter_totals(job), [(5, 5, 3)])


def test_counters_are_zero_before_any_file_is_ingested(deliver):
    job = deliver(counts.start_word_counters, "the", "the", extension="copying")
    assert_rows(counts.read_counter_totals(job), [(0, 0, 0)])
