"""Feature scaling, and summary statistics for vectors and feature matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    rint,
    signum,
    stddev_samp,
    zip_with,
)

from clickloom.functions import vectors
from clickloom.functions.columns import explode_rows
from clickloom.operators.ranking import top_k, with_index
from clickloom.plans.scratch import materialize, store

TRANSPOSED_SCHEMA = """column_no bigint, sample_id bigint, centred double, rounded double, floored double,
    ceiled double, signum int, row_no int"""


def scale_features(samples: DataFrame) -> DataFrame:
    """Return one row per sample and feature with its z-score (``standardized``) and min-max value (``rescaled``).

    A constant feature yields 0 and 0.5 respectively.
    """
    values = samples.select(
        "sample_id", posexplode("features").alias("feature_no", "x")
    )
    feature_stats = values.groupBy("feature_no").agg(
        avg("x").alias("mean"),
        stddev_samp("x").alias("deviation"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    # Safe to broadcast: ``feature_stats`` has only one row per feature.
    return values.join(broadcast(feature_stats), "feature_no").selectExpr(
        "sample_id",
        "feature_no",
        "if(high > low, (x - mean) / deviation, 0d) AS standardized",
        "if(high > low, (x - low) / (high - low), 0.5d) AS rescaled",
    )


def filter_valid_embeddings(embeddings: DataFrame, width: int) -> DataFrame:
    """Cast ``embedding`` to ``array<double>`` and keep the rows where it has exactly ``width`` finite values."""
    cast_embeddings = embeddings.withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    return cast_embeddings.filter(vectors.is_valid_vector("embedding", width))


def describe_embeddings(embeddings: DataFrame, width: int) -> DataFrame:
    """Compare the two halves of each valid embedding, and compute its sum, maximum and maximum prefix sum."""
    half_width = width // 2
    first_half = F.slice("embedding", 1, half_width)
    second_half = F.slice("embedding", -half_width, half_width)
    return filter_valid_embeddings(embeddings, width).select(
        "vec_id",
        vectors.dot(first_half, second_half).alias("half_dot"),
        vectors.manhattan_distance(first_half, second_half).alias("half_distance"),
        vectors.count_both_positive(first_half, second_half).alias("both_positive"),
        vectors.total("embedding").alias("total"),
        array_max("embedding").alias("max_value"),
        vectors.argmax("embedding").alias("max_at"),
        vectors.max_prefix_sum("embedding").alias("max_prefix"),
    )


def describe_matrix(samples: DataFrame, width: int) -> DataFrame:
    """Return the feature matrix's row sums, column sums, diagonal and trace as ``kind, idx, amount``.

    Matrix rows are ordered by ``sample_id``.
    """
    sample_sums = materialize(
        samples.select("sample_id", vectors.total("features").alias("amount"))
    )
    row_sums = with_index(sample_sums, ["sample_id"]).selectExpr(
        "'row_sum' AS kind", "idx", "amount"
    )

    columns = samples.select(
        lit("column_sum").alias("kind"), posexplode("features").alias("idx", "amount")
    )
    row_index = col("place") - 1
    diagonal_value = get("features", row_index)
    diagonal = top_k(
        samples.select("sample_id", "features"), ["sample_id"], width
    ).select(
        explode_rows(
            ["kind", "idx", "amount"],
            [("diagonal", row_index, diagonal_value), ("trace", 0, diagonal_value)],
        )
    )
    return row_sums.unionByName(
        columns.union(diagonal)
        .groupBy("kind", "idx")
        .agg(F.sum("amount").alias("amount"))
    )


def write_transposed(samples: DataFrame, width: int, folder: str) -> None:
    """Write the transposed matrix, with one matrix column per sample in ``sample_id`` order, partitioned by ``row_no``.

    Each matrix column holds the features followed by the response, each centred on its midrange. Every entry also
    includes its sign and its ``rounded`` (ties towards positive infinity), ``floored`` and ``ceiled`` values.
    """
    values = array_append("features", col("response")).alias("values")
    columns = store(samples.select("sample_id", values), "matrix-columns")
    elements = (get("values", index) for index in range(width + 1))
    midranges = columns.agg(
        array(*(F.min(value) / 2 + F.max(value) / 2 for value in elements))
    ).first()[0]
    # Adding 0.0 normalises -0.0 to 0.0.
    centred = zip_with(
        "values",
        lit(midranges).cast("array<double>"),
        lambda x, midrange: x - midrange + 0.0,
    )
    indexed = with_index(columns, ["sample_id"], "column_no")
    entries = indexed.select("*", posexplode(centred).alias("row_no", "centred"))

    # Spark's built-in floor and ceil return bigint, which would overflow for large values.
    value = col("centred")
    nearest = rint("centred")
    floored = nearest - (nearest > value).cast("int") + 0.0
    ceiled = nearest + (nearest < value).cast("int")
    rounded = nearest + (value - nearest == 0.5).cast("int")
    derived_cols = {
        "rounded": rounded,
        "floored": floored,
        "ceiled": ceiled,
        "signum": signum(value).cast("int"),
    }
    entries.drop("values").withColumns(derived_cols).write.partitionBy(
        "row_no"
    ).parquet(folder)


def read_transposed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries written by :func:`write_transposed`. Filtering on ``row_no`` enables partition pruning."""
    entries = spark.read.schema(TRANSPOSED_SCHEMA).parquet(folder)
    return entries.select("row_no", *entries.columns[:-1])
