"""Tests for column expressions on boundary values and malformed text."""

from datetime import date

import pytest
from pyspark.sql.functions import array_size

from clickloom.functions import columns, json, text, times, vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(table):
    """Assert that an expression over column ``x`` returns the expected value for each input."""

    def assert_expression(expression, cases, data_type="string"):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        actual = (
            table(f"x {data_type}", [(value,) for value in inputs])
            .select(expression)
            .collect()
        )
        assert [row[0] for row in actual] == list(expected)

    return assert_expression


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    invalid = [
        *(
            "2018-02-30 10:00:00",
            "2018-08-29 24:00:00",
            "2018-08-29 10:00:60",
            "2018-8-29 10:00:00",
        ),
        *(
            "2018-08-29T10:00:00",
            " 2018-08-29 10:00:00",
            "2018-08-29 10:00:00\n",
            "2018-08-29",
            "",
            None,
        ),
    ]
    valid = {
        "1970-01-01 00:01:01": 61,
        "1969-12-31 23:59:59": -1,
        "2016-02-29 00:00:00": 1456704000,
    }
    check(times.parse_time("x"), valid | dict.fromkeys(invalid))


def test_parse_web_log_time(check):
    cases = {
        "02/01/1970:00:00:05": 86405,
        "31/02/2018:10:00:00": None,
        "1970-01-02 00:00:05": None,
    }
    check(times.parse_web_log_time("x"), cases)


def test_timestamps_round_trip_across_session_dst_transitions(check):
    dst_gap = "2018-10-07 02:30:00"
    dst_overlap = "2018-04-01 02:30:00"
    check(
        times.format_time(times.parse_time("x")),
        {dst_gap: dst_gap, dst_overlap: dst_overlap},
    )


def test_time_keys_and_dates(check):
    check(
        times.time_key("x", "hour"),
        {3599: "1970-01-01_00", 3600: "1970-01-01_01"},
        "bigint",
    )
    check(times.time_key("x", "minute"), {61: "1970-01-01_00:01"}, "bigint")
    check(
        times.utc_date("x"),
        {-1: date(1969, 12, 31), 86399: date(1970, 1, 1), 2**62: None},
        "bigint",
    )
    check(
        times.floor_div("x", 1000),
        {-1: -1, 1999: 1, 2**62 + 999: (2**62 + 999) // 1000},
        "bigint",
    )


def test_words_preserves_tabs_case_and_punctuation(check):
    check(text.words("x"), {" a  B,\tc\r\né ": ["a", "B,\tc", "é"], "": [], None: None})


def test_tokenize_splits_on_everything_except_ascii_letters(check):
    check(
        text.tokenize("x"),
        {"Café it's 3\N{KELVIN SIGN}m": ["caf", "it", "s", "m"], "12": []},
    )


def test_numbers_are_parsed_strictly(check):
    check(
        text.parse_unsigned_int("x", 3),
        {"007": 7, "1234": None, "-1": None, " 1": None, "1\n": None, "١": None},
    )
    check(
        text.parse_signed_int("x"), {"-12": -12, "+3": 3, "1.0": None, "9" * 20: None}
    )
    check(
        text.parse_unsigned_decimal("x"),
        {"12.5": 12.5, "12.": None, "-1": None, "1e3": None},
    )
    check(
        text.parse_double("x"),
        {"-1.5E2": -150.0, ".5": 0.5, "NaN": None, "1d": None, "": None},
    )


def test_parse_id_list_skips_invalid_ids(check):
    cases = {"1, 02 ,n/a,1,": [1, 2, 1], "3 4,-5,\t6," + "9" * 19: [], "": [], None: []}
    check(text.parse_id_list("x"), cases)


def test_clean_text(check):
    check(
        text.clean_text("x"),
        {" Ann,, ": "Ann,", "Ann ,": "Ann ", "\tAnn": "\tAnn", " , ": None, None: None},
    )


def test_format_key_values_omits_empty_values(table):
    df = table("a string, b int, c string", [("x", 1, ""), (None, None, "")])
    formatted_df = df.select(
        text.format_key_values(text.columns_to_map(["b", "a", "c"]))
    )
    assert [row[0] for row in formatted_df.collect()] == ["b=1|a=x", ""]


def test_json_fields_are_null_on_type_mismatch(check):
    document = json.parse_json_strict("x")
    wrong_types = [
        '{"a": "7"}',
        '{"a": 7.5}',
        '{"a": true}',
        '{"a": 3000000000}',
        '{"A": 7}',
        '[{"a": 7}]',
    ]
    check(
        json.get_integer_field(document, "$.a", "int"),
        {' {"a": 7} ': 7} | dict.fromkeys(wrong_types),
    )
    check(
        json.get_string_field(document, "$.a"),
        {'{"a": "é\\""}': 'é"', '{"a": 7}': None, '{"a": {}}': None},
    )
    check(
        array_size(json.get_array_field(document, "$.a")),
        {'{"a": [1, null]}': 2, '{"a": {}}': None},
    )


def test_malformed_json_parses_to_null(check):
    # Synthetic malformed documents.
    malformed = [
        '{"a": 7',
        '{"a": 7} x',
        '{"a": 7}}',
        '{"a": 7}, {"a": 8}',
        "{'a': 7}",
        "a=7",
        "",
        None,
    ]
    malformed += [
        '{"a": 7},"x":1',
        '{"a": 7}}] junk',
        '{"a": 7},"x"] junk',
        '{"a": 7}]',
        '{"a": 7, "b": NaN}',
    ]
    check(
        json.get_integer_field(json.parse_json_strict("x"), "$.a"),
        dict.fromkeys(malformed),
    )


def test_duplicate_json_key_uses_last_value(table):
    df = table("x string", [('{"note": 1, "note": 2, "a": {"b": 6, "b": 7}}',)])
    assert (
        json.with_parsed_json(df, "doc", "x")
        .select(json.get_integer_field("doc", "$.a.b"))
        .first()[0]
        == 7
    )


def test_is_finite_and_bucketize(check):
    check(
        columns.is_finite("x"),
        [(1.0, True), (NAN, False), (-INF, False), (None, None)],
        "double",
    )
    check(
        columns.bucketize("x", {"low": 1, "mid": 5}, "high"),
        {1: "low", 2: "mid", 6: "high", None: None},
        "int",
    )


def test_vector_reductions(check):
    data_type = "array<double>"
    invalid_cases = [
        ([1.0], False),
        ([1.0, NAN], False),
        ([1.0, INF], False),
        ([1.0, None], None),
    ]
    check(
        vectors.is_valid_vector("x", 2), [([1.0, 2.0], True), *invalid_cases], data_type
    )
    check(vectors.argmax("x"), [([1.0, 3.0, 3.0], 1)], data_type)
    check(
        vectors.max_prefix_sum("x"),
        [([-2.0, -1.0], -2.0), ([1.0, 2.0, -5.0, 4.0], 3.0)],
        data_type,
    )
