"""Matrix factorisation recommender trained with alternating least squares (ALS)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clickloom.functions.columns import all_not_null, unit_hash
from clickloom.functions.vectors import dot
from clickloom.jobs.ml.arrays import to_list_array, to_matrix
from clickloom.jobs.ml.samples import SEED
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import top_n_per_group
from clickloom.plans.scratch import store
from clickloom.sources.files import parse_delimited

# Each user's or product's rated pairs are aggregated in blocks of about this size. Merging the partial sums is exact.
PARTNERS_PER_LOT = 20_000
# Approximate number of users or products per block when scoring recommendations.
IDS_PER_BLOCK = 20_000
USERS_PER_BATCH = 256

_RATING_LINE_PATTERN = r"\A[0-9]{1,18},[0-9]{1,18},[0-9](\.[0-9]+)?\z"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines into ``user_id, product_id, rating`` rows, skipping malformed lines."""
    valid_lines = lines.filter(col("line").rlike(_RATING_LINE_PATTERN))
    return parse_delimited(
        valid_lines, "user_id bigint, product_id bigint, rating double"
    )


@dataclass(frozen=True)
class Recommender:
    """An ALS model made up of the factor tables ``user_id, user_factors`` and ``product_id, product_factors``."""

    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to each user-product pair; null if either was not in the training data."""
        with_user_factors = join_lookup(pairs, self.users, ["user_id"], "left")
        with_factors = join_lookup(
            with_user_factors, self.products, ["product_id"], "left"
        )
        return with_factors.select(
            *pairs.columns, dot("user_factors", "product_factors").alias("prediction")
        )

    def mean_squared_error(self, ratings: DataFrame) -> float | None:
        return (
            self.predict(ratings)
            .selectExpr("avg(pow(prediction - rating, 2))")
            .first()[0]
        )

    def recommend(self, ratings: DataFrame, places: int = 10) -> DataFrame:
        """Return each user's top ``places`` unrated products as ``user_id, place, product_id, score``.

        The ranking is exact, with ties going to the smaller product id. Each pair of user and product blocks is
        scored within a task, which emits only the top candidates per user.
        """
        n_user_blocks, n_product_blocks = (
            df.count() // IDS_PER_BLOCK + 1 for df in (self.users, self.products)
        )
        keys = {
            "user_block": pmod(xxhash64("user_id"), lit(n_user_blocks)).cast("int"),
            "product_block": pmod(xxhash64("product_id"), lit(n_product_blocks)).cast(
                "int"
            ),
        }
        rated = ratings.groupBy("user_id", keys["product_block"].alias("product_block"))
        users = (
            self.users.withColumn(
                "product_block", explode(sequence(lit(0), lit(n_product_blocks - 1)))
            )
            .join(
                rated.agg(collect_set("product_id").alias("rated")),
                ["user_id", "product_block"],
                "left",
            )
            .withColumn("user_block", keys["user_block"])
        )
        products = self.products.withColumn(
            "user_block", explode(sequence(lit(0), lit(n_user_blocks - 1)))
        )
        tiles = users.groupBy(*keys).cogroup(
            products.withColumn("product_block", keys["product_block"]).groupBy(*keys)
        )
        candidates = tiles.applyInArrow(
            lambda users, products: _rank_unrated_products(users, products, places),
            "user_id bigint, product_id bigint, score double",
        )
        ranked = top_n_per_group(
            candidates, ["user_id"], [-col("score"), "product_id"], places
        )
        return ranked.select("user_id", "place", "product_id", "score")

    def save(self, folder: str) -> None:
        self.users.write.parquet(f"{folder}/users")
        self.products.write.parquet(f"{folder}/products")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        return cls(
            spark.read.parquet(f"{folder}/users"),
            spark.read.parquet(f"{folder}/products"),
        )


def train_recommender(
    ratings: DataFrame,
    factors: int = 10,
    iterations: int = 10,
    regularization: float = 0.01,
    seed: int = SEED,
) -> Recommender:
    """Fit latent factors to all ratings, including duplicate user-product pairs.

    Each iteration solves a least-squares problem for every product and then every user over all its ratings, with a
    penalty of ``regularization`` per rating. Unlike Spark's built-in ALS, no single task needs all ratings of a hot
    product or user. The result is deterministic given the ratings and the seed.
    """
    by_pair = ratings.filter(all_not_null("user_id", "product_id", "rating")).groupBy(
        "user_id", "product_id"
    )
    # Sum as decimals so that the result does not depend on row order.
    rating_sum = F.sum(col("rating").cast("decimal(28, 15)")).cast("double")
    pairs = store(
        by_pair.agg(count("*").alias("n"), rating_sum.alias("total")), "rated-pairs"
    )
    user_blocks = _group_into_blocks(pairs, "user_id", "product_id")
    product_blocks = _group_into_blocks(pairs, "product_id", "user_id")

    initial_factors = array(
        *(unit_hash(["id", lit(index)], seed) for index in range(factors))
    ).alias("factors")
    users = products = user_blocks.select("id").distinct().select("id", initial_factors)
    for _ in range(iterations):
        products = store(
            _solve_factors(product_blocks, users, factors, regularization),
            "product-factors",
        )
        users = store(
            _solve_factors(user_blocks, products, factors, regularization),
            "user-factors",
        )
    return Recommender(
        users.toDF("user_id", "user_factors"),
        products.toDF("product_id", "product_factors"),
    )


def _group_into_blocks(pairs: DataFrame, id_col: str, other: str) -> DataFrame:
    """Key the pairs by ``id_col`` as ``id, lot, partner, n, total``, where ``lot`` is a salt that splits hot keys."""
    keyed = pairs.select(
        col(id_col).alias("id"), col(other).alias("partner"), "n", "total"
    )
    hot_keys = (
        keyed.groupBy("id")
        .agg(ceil(count("*") / PARTNERS_PER_LOT).alias("lots"))
        .filter("lots > 1")
    )
    salt = pmod(xxhash64("partner"), coalesce("lots", lit(1)))
    return store(
        join_lookup(keyed, hot_keys, ["id"], "left")
        .withColumn("lot", salt)
        .drop("lots"),
        "rating-lots",
    )


def _solve_factors(
    blocks: DataFrame, fixed_factors: DataFrame, rank: int, regularization: float
) -> DataFrame:
    """Solve for one side's ``id, factors`` given the other side's ``fixed_factors``, which has the same schema."""
    rows, columns = np.triu_indices(rank)

    @arrow_udf("array<double>")
    def build_normal_equations(batch: pa.Array) -> pa.Array:
        """Return the upper triangle of each block's normal matrix, followed by its right-hand side."""
        pairs = batch.flatten()
        counts, totals = (pairs.field(name).to_numpy() for name in ("n", "total"))
        fixed = to_matrix(pairs.field("factors")).T.copy()
        offsets = _get_start_offsets(batch)
        terms = (
            counts * (fixed[i] * fixed[j] + regularization * (i == j))
            for i, j in zip(rows, columns)
        )
        sums = [
            *(np.add.reduceat(term, offsets) for term in terms),
            *np.add.reduceat(fixed * totals, offsets, axis=1),
        ]
        return to_list_array(np.column_stack(sums))

    @arrow_udf("array<double>")
    def solve_normal_equations(partial_sums: pa.Array) -> pa.Array:
        sums = np.add.reduceat(
            to_matrix(partial_sums.flatten()), _get_start_offsets(partial_sums)
        )
        matrices = np.empty((len(sums), rank, rank))
        matrices[:, rows, columns] = matrices[:, columns, rows] = sums[:, :-rank]
        return to_list_array(np.linalg.solve(matrices, sums[:, -rank:, None])[:, :, 0])

    joined = join_lookup(blocks, fixed_factors.toDF("partner", "factors"), ["partner"])
    # Partial aggregation does not shrink lists, so shuffle raw rows. Sorting makes the summation order deterministic.
    pairs = sort_array(collect_list(struct("partner", "n", "total", "factors"))).alias(
        "pairs"
    )
    pairs_by_block = joined.repartition("id", "lot").groupBy("id", "lot").agg(pairs)
    partial_sums = pairs_by_block.select(
        "id", build_normal_equations("pairs").alias("part")
    ).repartition("id")
    partial_sums_by_id = partial_sums.groupBy("id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return partial_sums_by_id.select(
        "id", solve_normal_equations("parts").alias("factors")
    )


def _get_start_offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets[:-1] - offsets[0]


def _rank_unrated_products(
    users: pa.Table, products: pa.Table, places: int
) -> pa.Table:
    users = users.sort_by("user_id")
    products = products.sort_by("product_id")
    results = [
        pa.schema(
            {"user_id": pa.int64(), "product_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(products):
        return results[0]
    product_ids = products["product_id"].to_numpy()
    product_factors = to_matrix(products["product_factors"])
    for batch in users.to_batches(USERS_PER_BATCH) if len(users) else ():
        scores = to_matrix(batch["user_factors"]) @ product_factors.T
        rated_idx = pc.index_in(batch["rated"].flatten(), products["product_id"])
        scores[
            pc.list_parent_indices(batch["rated"]).filter(rated_idx.is_valid()),
            rated_idx.drop_null(),
        ] = -np.inf
        for _ in range(min(places, len(products))):
            top_idx = np.arange(len(batch)), scores.argmax(1)
            top_rows = pa.table(
                {
                    "user_id": batch["user_id"],
                    "product_id": product_ids[top_idx[1]],
                    "score": scores[top_idx],
                }
            )
            results.append(top_rows.filter(scores[top_idx] > -np.inf))
            scores[top_idx] = -np.inf
    return pa.concat_tables(results).combine_chunks()
