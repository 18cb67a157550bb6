"""Filter, split and oversample training data with the schema ``sample_id, label, response, features``."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from clickloom.functions.columns import is_finite, unit_hash
from clickloom.functions.vectors import is_valid_vector

FEATURE_COUNT = 12
# Column holding the features as the ML vector that Spark estimators expect.
VECTOR_COL = "vector"
SEED = 1

_COPIES_PER_CHUNK = 10_000


def prepare_valid_samples(points: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Keep the samples with exactly ``width`` finite features, and add those features as a ``vector`` column."""
    return points.filter(is_valid_vector("features", width)).withColumn(
        VECTOR_COL, array_to_vector("features")
    )


def filter_labelled(samples: DataFrame) -> DataFrame:
    return samples.filter(col("label").isin(0.0, 1.0))


def filter_finite_response(samples: DataFrame) -> DataFrame:
    return samples.filter(is_finite("response"))


def mark_holdout(samples: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Mark a reproducible random ``fraction`` of the samples as ``held_out``, for evaluation only."""
    return samples.withColumn("held_out", unit_hash(["sample_id"], seed) < fraction)


@dataclass(frozen=True)
class Balance:
    """Oversampling factors (copies per sample) that make classes 0 and 1 roughly the same size."""

    of_zeros: int
    of_ones: int

    @classmethod
    def of(cls, samples: DataFrame, base_copies: int = 5) -> "Balance":
        """Assign ``base_copies`` to the majority class and proportionally more, rounded down, to the minority class."""
        class_counts = samples.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        return cls(
            *(
                base_copies * max(class_counts) // count if count else base_copies
                for count in class_counts
            )
        )

    def copies(self) -> Column:
        """Return each sample's copy count. Estimators that support weights can use it instead of replicated rows."""
        return when(col("label") == 0, self.of_zeros).otherwise(self.of_ones)

    def apply(self, samples: DataFrame) -> DataFrame:
        """Replicate each sample, numbering its copies from 1 in ``copy_no``."""
        num_copies = self.copies()
        if max(self.of_zeros, self.of_ones) <= _COPIES_PER_CHUNK:
            return samples.withColumn("copy_no", explode(sequence(lit(1), num_copies)))

        # Exploding a very rare class would skew the few tasks that hold it, so repartition chunks of copies first.
        chunks = samples.withColumn(
            "_lot", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_CHUNK)))
        )
        repartitioned = chunks.repartition(
            samples.sparkSession.sparkContext.defaultParallelism, "sample_id", "_lot"
        )
        copy_numbers = sequence(
            "_lot", least(col("_lot") + (_COPIES_PER_CHUNK - 1), num_copies)
        )
        return repartitioned.withColumn("copy_no", explode(copy_numbers)).drop("_lot")
