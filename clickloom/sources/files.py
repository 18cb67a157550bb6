"""Batch and streaming I/O for text, delimited, JSON and Parquet files."""

from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, from_json, get, split, trim
from pyspark.sql.types import StructType

from clickloom.functions.columns import with_column_evaluated_once
from clickloom.functions.text import null_if_empty
from clickloom.sources.storage import StoragePath

# These options preserve quotes and surrounding whitespace across a write/read round trip.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, one row per line."""
    return spark.read.text(path).select(col("value").alias("line"))


def split_fields(
    lines: DataFrame, separator: str, names: Sequence[str | None]
) -> DataFrame:
    """Replace ``line`` with its untrimmed leading fields and the total field count, ``n_fields``.

    Missing fields are null, and a field named ``None`` is skipped. Supports streaming input.
    """
    fields = col("_fields")
    # Java's split has a fast path for a single literal character, so escape only regex metacharacters.
    pattern = "".join(
        f"\\{char}" if char in r"\.[]{}()*+?^$|" else char for char in separator
    )
    field_cols = {
        name: get(fields, position) for position, name in enumerate(names) if name
    }
    split_df = with_column_evaluated_once(
        lines, "_fields", split("line", pattern)
    ).drop("line")
    return split_df.withColumns({**field_cols, "n_fields": array_size(fields)}).drop(
        "_fields"
    )


def parse_delimited(lines: DataFrame, schema: str, separator: str = ",") -> DataFrame:
    """Replace ``line`` with trimmed, typed fields. Empty or malformed values become null. Supports streaming input."""
    fields = StructType.fromDDL(schema)
    typed_cols = {
        field.name: null_if_empty(trim(field.name)).try_cast(field.dataType)
        for field in fields
    }
    return (
        split_fields(lines, separator, fields.names)
        .withColumns(typed_cols)
        .drop("n_fields")
    )


def read_csv(
    spark: SparkSession,
    pattern: str,
    schema: str | None = None,
    *,
    header: bool = True,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read all CSV files matching a glob pattern. Without a schema, types are inferred in an extra pass.

    ``multiline`` allows line breaks in quoted fields, but makes files non-splittable (one task reads a whole file).
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, header=header, sep=separator, multiLine=multiline
    )
    return reader.csv(pattern, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    separator: str = ",",
    replace: bool = False,
) -> None:
    """Write CSV files. With ``replace``, overwrite any previous export at ``path``."""
    mode = _save_mode(df.sparkSession, path, "part-*.csv", replace)
    df.write.options(**_CSV_OPTIONS, header=header, sep=separator).csv(path, mode=mode)


def read_json_lines(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read JSON Lines files. If ``schema`` is ``None``, it is inferred in an extra pass."""
    return spark.read.json(path, schema=schema)


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Replace ``line`` with its parsed JSON fields. Missing fields are null. Supports streaming input."""
    other_cols = [name for name in lines.columns if name != "line"]
    return with_column_evaluated_once(
        lines, "_record", from_json("line", schema)
    ).select(*other_cols, "_record.*")


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], *, replace: bool = False
) -> None:
    """Write Parquet partitioned by the given columns. With ``replace``, overwrite the entire existing table.

    Rebalancing produces well-sized files: small partitions share a task and large ones are split across tasks.
    """
    mode = _save_mode(df.sparkSession, path, f"{partition_by[0]}=*", replace)
    df.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode, partition_by)


def _save_mode(
    spark: SparkSession, path: str, output_pattern: str, replace: bool
) -> str:
    """Return the save mode. Only previous output may be overwritten, so a mistyped path cannot cause data loss."""
    if not replace:
        return "errorifexists"
    for name in StoragePath(spark, path).names():
        if not any(
            fnmatch(name, pattern)
            for pattern in (output_pattern, "_SUCCESS", "_temporary", ".*.crc")
        ):
            raise ValueError(
                f"{path} is not replaced: it holds {name}, which is no earlier output"
            )
    return "overwrite"


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
    name_pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files matching ``name_pattern`` as they arrive in a directory."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("pathGlobFilter", name_pattern)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def watch_lines(
    spark: SparkSession,
    path: str,
    *,
    name_pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream text files arriving in a directory into a ``line`` column, one row per line."""
    return watch_folder(
        spark,
        path,
        "line string",
        file_format="text",
        name_pattern=name_pattern,
        files_per_batch=files_per_batch,
    )
