"""Read labelled vectors from text formats and store them as Parquet for downstream jobs."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, posexplode, trim

from clickloom.functions.text import parse_double, words
from clickloom.functions.vectors import is_valid_vector
from clickloom.jobs.ml.samples import VECTOR_COL
from clickloom.sources.files import read_lines, split_fields


def read_sparse(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read ``label, vector`` rows from LibSVM lines (``label index:value ...``, with 1-based indexes)."""
    return (
        spark.read.format("libsvm")
        .option("numFeatures", width)
        .load(path)
        .toDF("label", VECTOR_COL)
    )


def read_dense(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read ``label, vector`` rows from ``label,value value ...`` lines, skipping malformed lines."""
    parsed = split_fields(read_lines(spark, path), ",", ["label", "features"]).select(
        parse_double(trim("label")).alias("label"),
        words("features", " ").try_cast("array<double>").alias("features"),
    )
    valid_rows = parsed.filter(isnotnull("label") & is_valid_vector("features", width))
    return valid_rows.select("label", array_to_vector("features").alias(VECTOR_COL))


READERS = {"sparse": read_sparse, "dense": read_dense}


def import_vectors(
    spark: SparkSession, text_format: str, path: str, width: int, folder: str
) -> None:
    """Import vectors from text files into the ``text_format`` partition of the vector table in ``folder``."""
    READERS[text_format](spark, path, width).write.parquet(
        f"{folder}/text_format={text_format}"
    )


def load_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load all vectors imported into ``folder`` as ``label, vector, text_format``."""
    return spark.read.parquet(folder)


def profile_vectors(vectors: DataFrame) -> DataFrame:
    """Compute counts and sums per source format, label and feature, to reconcile an import with its source."""
    entries = posexplode(vector_to_array(col(VECTOR_COL))).alias("feature_no", "x")
    return (
        vectors.select("text_format", "label", entries)
        .groupBy("text_format", "label", "feature_no")
        .agg(
            count("*").alias("n_samples"),
            count_if(col("x") != 0).alias("n_nonzero"),
            F.sum("x").alias("total"),
        )
    )
