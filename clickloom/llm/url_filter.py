"""Allow or block URLs using host and path rules.

Each URL is expanded into lookup expressions that a rule could match, such as ``example.org/es/`` and ``org/``. These
are joined to the rules on a SHA-256 prefix, and candidate matches are verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from clickloom.functions.columns import all_not_null
from clickloom.operators.joins import join_lookup
from clickloom.plans.scratch import store

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_BROADCAST_BYTES = 32 * 1024**2
# Estimated size of a rule excluding its text: digest, prefix, verdict and row overhead.
RULE_BYTES = 128


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url: str = "url",
    page_id: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Match pages against URL rules and add ``host, path, rule, verdict``, replacing any columns with those names.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased. The path runs from
    there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of the URL's
    path; a null path matches any path. The longest rule takes precedence, with ties broken by the longer host, then by
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules without a host are ignored,
    and an unknown verdict raises ``ValueError``.

    Each input row is returned exactly once. ``page_id`` only salts frequent URLs, so it may be null or duplicated.
    """
    hashed_rules_df = store(_hash_rules(rules, prefix_bytes), "url-rules")
    size_bytes, depths, lengths, invalid_count = hashed_rules_df.agg(
        coalesce(F.sum(octet_length("rule") + RULE_BYTES), lit(0)),
        collect_set("depth"),
        collect_set("path_length"),
        count_if(~coalesce(col("verdict").isin(*VERDICTS), lit(False))),
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {' or '.join(VERDICTS)}"
        )

    host, path = (
        coalesce(regexp_extract(url, URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    parsed_df = pages.select(
        struct("*").alias("row"),
        xxhash64(page_id).alias("salt"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    join_keys = ["salt", "host", "path"]
    expressions_df = _expand_lookup_expressions(
        parsed_df.select(join_keys), sorted(depths), sorted(lengths)
    )
    expressions_df = expressions_df.withColumn(
        "prefix", substring("expression_digest", 1, prefix_bytes)
    )
    candidates_df = join_lookup(
        expressions_df,
        (
            broadcast(hashed_rules_df)
            if size_bytes <= MAX_BROADCAST_BYTES
            else hashed_rules_df
        ),
        ["prefix"],
    )
    matches_df = candidates_df.filter(col("expression_digest") == col("digest"))
    best_matches_df = matches_df.groupBy(join_keys).agg(
        F.max(struct(F.length("rule"), "depth", "verdict", "rule")).alias("won")
    )

    verdict = coalesce("won.verdict", lit(default))
    output_row = (
        col("row").withField("host", col("host")).withField("path", col("path"))
    )
    output_row = output_row.withField("rule", col("won.rule")).withField(
        "verdict", verdict
    )
    return (
        join_lookup(parsed_df, best_matches_df, join_keys, "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return rules.filter(all_not_null("host") & (col("host") != "")).select(
        substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("digest"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )


def _expand_lookup_expressions(
    urls_df: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Return a row per host suffix and path prefix, limited to the host depths and path lengths used by the rules."""
    labels = col("labels")
    depth = explode(
        F.filter(lit(depths).cast("array<int>"), lambda x: x <= size(labels))
    )
    length = explode(
        F.filter(lit(lengths).cast("array<int>"), lambda x: x <= F.length("path"))
    )
    expanded_df = urls_df.withColumn("labels", split("host", r"\.")).withColumn(
        "kept", depth
    )
    suffix = array_join(F.slice(labels, -col("kept"), col("kept")), ".")
    digest = _digest(suffix, left(col("path"), col("length")))
    return expanded_df.withColumn("length", length).select(
        *urls_df.columns, digest.alias("expression_digest")
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host cannot contain "#", so it is an unambiguous delimiter between host and path.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
