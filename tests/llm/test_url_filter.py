import random

import pytest
from pyspark.sql.functions import lit

from clickloom.llm import queries, sql, url_filter
from clickloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.support import assert_matches_sql, assert_rows, data_dir

PAGE_SCHEMA = "page_id bigint, url string"
# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/x?y#z",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/23", "example.org", "/en/23", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
    (
        "http://É.a.b.c.d.e.f.g.com/fr/" + "x" * 9999,
        "É.a.b.c.d.e.f.g.com",
        "/fr/" + "x" * 9999,
        "com/fr/",
        "allow",
    ),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_stored_pages_match_sql(spark):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir()), sql.URL_VERDICTS, data_dir()
    )


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(table):
    rows = [(page_id, *case) for case in CASES for page_id in (None, 1, 1)]
    result_df = apply_url_rules(
        table(PAGE_SCHEMA, [row[:2] for row in rows]),
        table(RULE_SCHEMA, queries.URL_RULES),
    )
    assert_rows(result_df, rows)


def test_rule_tie_breaking_and_column_name_collisions(table):
    rules = [
        ("A.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("c", None, "allow"),
        ("c", "", "block"),
    ]
    rules += [(None, "/", "block")]
    pages = table(PAGE_SCHEMA, [(1, "s://a.b/xy"), (2, "s://c"), (3, "s://d/")])
    pages = pages.withColumns({name: lit(0) for name in ("verdict", "salt", "row")})
    result_df = apply_url_rules(pages, table(RULE_SCHEMA, rules), default="review")
    assert result_df.columns == [*pages.columns, "host", "path", "rule"]
    expected = [("a.b/", "allow", 0), ("c", "block", 0), (None, "review", 0)]
    assert_rows(result_df.select("rule", "verdict", "salt"), expected)


def test_resolves_prefix_collisions_without_broadcast(table, monkeypatch, setting):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    blocked = set(random.Random(0).sample(range(2000), 1000))
    rules = table(RULE_SCHEMA, [(f"site{i}.test", "/", "block") for i in blocked])
    pages = table(
        PAGE_SCHEMA, [(i, f"http://www.site{i}.test/page") for i in range(2000)]
    )
    result_df = apply_url_rules(pages, rules, prefix_bytes=1)
    assert_rows(
        result_df.select("page_id", "verdict"),
        [(i, "block" if i in blocked else "allow") for i in range(2000)],
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(table):
    page = table(PAGE_SCHEMA, [(1, "http://example.org/es/")])
    assert apply_url_rules(
        page.limit(0), table(RULE_SCHEMA, queries.URL_RULES)
    ).isEmpty()
    assert_rows(
        apply_url_rules(page, table(RULE_SCHEMA, [])).select("rule", "verdict"),
        [(None, "allow")],
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(page, table(RULE_SCHEMA, [("org", "/", None)]))
