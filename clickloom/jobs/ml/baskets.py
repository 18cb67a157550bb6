"""Market basket analysis: find items that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, isnotnull, size

from clickloom.functions.columns import with_column_evaluated_once
from clickloom.functions.text import format_sorted_list, parse_id_list
from clickloom.plans.scratch import materialize


def build_category_baskets(actions: DataFrame) -> DataFrame:
    """Return the distinct categories of each order as ``items``."""
    orders = actions.filter(isnotnull("order_category_ids"))
    baskets = with_column_evaluated_once(
        orders, "items", array_distinct(parse_id_list("order_category_ids"))
    )
    return baskets.filter("size(items) > 0").select("items")


def find_frequent_itemsets(baskets: DataFrame, min_support: float = 0.4) -> DataFrame:
    """Return ``itemset, set_size, n_baskets`` for every itemset in at least ``min_support`` of the baskets."""
    baskets = materialize(baskets)
    n_baskets = max(baskets.count(), 1)
    min_count = max(math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    # Subtract 0.5 from the count so that rounding cannot exclude an itemset exactly at the threshold.
    model = FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets)
    return model.freqItemsets.select(
        format_sorted_list("items").alias("itemset"),
        size("items").alias("set_size"),
        col("freq").alias("n_baskets"),
    )
