import random

import numpy as np
import pyarrow as pa

from clickloom.llm.batches import intersection_sizes
from clickloom.llm.components import connected_components
from clickloom.llm.links import select_one_row_per_key, row_key
from clickloom.plans.scratch import store
from tests.llm.corpus import brute_force_connected_components
from tests.support import assert_rows, get_executed_plan


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [rng.sample(range(200, 300), 2) for _ in range(60)] * 2
    adjacency = np.zeros((300, 300), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True

    components_df = connected_components(
        table("node int, root int", [sorted(edge, reverse=True) for edge in edges])
    )
    expected = brute_force_connected_components(list(range(300)), adjacency)
    assert_rows(
        components_df, [(node, root) for node, _, root in expected if node != root]
    )


def test_intersection_sizes_match_python_sets():
    rng = random.Random(1)
    left, right = (
        [rng.sample(range(60), rng.randrange(30)) for _ in range(num_sets)]
        for num_sets in (9, 14)
    )
    counts = intersection_sizes(pa.array(left), pa.array(right), columns=7)
    assert counts.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_select_one_row_per_key_shuffles_each_side_once(spark):
    df = (
        spark.range(10)
        .selectExpr("id div 2 AS id")
        .select(row_key("id", "id").alias("key"), "id")
    )
    selected_df = select_one_row_per_key(
        df, store(df.filter("id < 2").select("key"), "keys"), "key"
    ).select("id")
    assert_rows(selected_df, [(0,), (1,)])
    assert get_executed_plan(selected_df).count("Exchange") == 2
