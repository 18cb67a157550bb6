"""DuckDB SQL fragments shared by the job packages' ``sql`` modules."""


def floor_to(expr: str, width: int) -> str:
    """Build SQL that rounds down to a multiple of ``width``, including for negative values."""
    return f"({expr} - ({expr} % {width} + {width}) % {width})"


def utc_date(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(epoch_seconds, 86400)} // 86400)::INT)"


def window_ends(epoch_seconds: str, size: int, slide: int) -> str:
    """Build SQL that yields the end of each sliding window containing the timestamp, one per row."""
    start = floor_to(epoch_seconds, slide)
    return f"unnest(generate_series({start} + {slide}, {start} + {size}, {slide}))"


def parse_time_strict(text: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses a timestamp to epoch seconds, or null if it does not round-trip through the format."""
    parsed = f"try_strptime({text}, '{time_format}')"
    return f"(CASE WHEN strftime({parsed}, '{time_format}') = {text} THEN epoch({parsed})::BIGINT END)"


def parse_id_list(text: str) -> str:
    """Build SQL that parses a comma-separated list of IDs, skipping malformed entries."""
    tokens = f"string_split({text}, ',')"
    return f"[TRY_CAST(p AS BIGINT) FOR p IN {tokens} IF regexp_full_match(p, ' *[0-9]{{1,18}} *')]"


def is_valid_vector(vector: str, dim: int) -> str:
    """Build a SQL predicate that checks for a list of exactly ``dim`` finite numbers."""
    return (
        f"(len({vector}) = {dim} AND len([x FOR x IN {vector} IF isfinite(x)]) = {dim})"
    )
