"""Verification and clustering of LSH candidates, shared by both near-duplicate operators.

Candidate pairs are never shuffled:

1. Rows with the same digest are collapsed into one *node* with a duplicate count.
2. In each bucket with several nodes, the node with the lowest hash is the *leader*, and buckets with the same leader
   form a *group*. Similar nodes share most of their buckets but have few distinct leaders, so a node's content is
   shuffled a few times rather than once per bucket.
3. Each member of a large group is compared with the most central member. Those within half the link distance form a
   *core*. By the triangle inequality a core is a clique, so its links are counted without pairwise comparison.
4. Each group is split into blocks. A pair of blocks that are not both in the core is a *tile*, compared in one task.
   A pair of nodes is counted only under their lowest shared leader, which prevents double counting.
5. A tile emits one row per linked node: its link count and an edge to the smallest node reachable within the tile.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.columns import ColumnOrName, as_column
from clickloom.llm.batches import run_starts, intersection_sizes
from clickloom.llm.components import connected_components
from clickloom.operators.joins import join_lookup
from clickloom.plans.scratch import store

# Approximate block capacity, in nodes or in total content elements, whichever is reached first.
BLOCK_NODES = 512
BLOCK_ELEMENTS = 500_000
TILE_KEY = ("leader", "left_block", "right_block")
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityMeasure:
    """A pairwise similarity function and its thresholds.

    ``similarity(left, right)`` scores all pairs from two content arrays, and pairs scoring at least ``threshold`` are
    linked. Two contents that each score at least ``halfway`` against a third must be guaranteed to meet ``threshold``.
    """

    similarity: Callable[[pa.Array, pa.Array], np.ndarray]
    threshold: float
    halfway: float


def row_key(row_id: ColumnOrName, content: ColumnOrName) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Keys sort by ``id``, nulls last."""
    row_id = as_column(row_id)
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(content).alias("hash"),
    )


def select_one_row_per_key(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return one row per :func:`row_key` in the materialised table ``wanted``, shuffling ``rows`` only once."""
    # A materialised key has nullable fields. Cast first, as a cast in the join would prevent reusing its partitioning.
    cast_rows = rows.withColumn(key, col(key).cast(wanted.schema[key].dataType))
    return cast_rows.join(wanted.hint("merge"), key, "left_semi").dropDuplicates([key])


def link_similar_rows(
    signatures: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return ``key, n_links, first`` per signature row, where ``first`` is the smallest key in its connected component.

    ``signatures`` has ``key, digest, elements, buckets``. Rows with equal digests are linked without comparison, and
    rows with a null digest are never linked. ``contents`` has ``key, content`` and is read once.
    """
    signatures = store(signatures, "signatures")
    signature_aggs = [first(name).alias(name) for name in ("elements", "buckets")]
    by_digest = signatures.filter(isnotnull("digest")).groupBy("digest")
    nodes = store(
        by_digest.agg(
            F.min("key").alias("node"), F.count("*").alias("copies"), *signature_aggs
        ),
        "nodes",
    )

    links = store(
        _verify_candidates(
            store(_build_group_memberships(nodes), "seats"),
            contents.toDF("node", "content"),
            measure,
        ),
        "links",
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.filter(col("node") != col("root")))

    components = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("first"),
        )
    )
    rows = join_lookup(
        signatures.select("key", "digest"),
        components.filter(col("n_links") > 0),
        ["digest"],
        "left",
    )
    return rows.select(
        "key",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", "key").alias("first"),
    )


def _build_group_memberships(nodes: DataFrame) -> DataFrame:
    """Return ``node, copies, leader, earlier, share, crowd`` for each group that a node belongs to.

    ``earlier`` lists the node's leaders below this one, ``share`` is the fraction of a block that the node fills, and
    ``crowd`` is the total size of its shared buckets."""
    # Rank collisions are harmless: the colliding nodes just join each other's groups.
    nodes = nodes.withColumn("rank", xxhash64("digest"))
    bucket_entries = nodes.select("rank", explode("buckets").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("rank").alias("leader"), F.count("*").alias("crowd")
    )
    shared_buckets = join_lookup(
        bucket_entries, buckets.filter(col("crowd") > 1), ["bucket"]
    ).groupBy("rank")
    leaders = shared_buckets.agg(
        sort_array(collect_set("leader")).alias("leaders"),
        F.sum("crowd").alias("crowd"),
    )

    memberships = nodes.join(leaders, "rank").select(
        "*", posexplode("leaders").alias("position", "leader")
    )
    block_fraction = least(
        greatest(col("elements") / BLOCK_ELEMENTS, lit(1 / BLOCK_NODES)), lit(1.0)
    )
    lower_leaders = F.slice("leaders", 1, col("position"))
    return memberships.select(
        "node",
        "copies",
        "leader",
        lower_leaders.alias("earlier"),
        block_fraction.alias("share"),
        "crowd",
    )


def _verify_candidates(
    memberships: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Verify candidates and return ``node, root, links`` for each linked node in each core and tile."""
    # Force sort-merge joins: everything joined with the contents grows with the corpus, so it must not be broadcast.
    contents = store(
        select_one_row_per_key(contents, memberships, "node"), "contents"
    ).hint("merge")
    # Use the member with the largest buckets as the centre, since it has the most in common with the others.
    centre_node = F.max(struct("crowd", "node"))["node"]
    groups = memberships.groupBy("leader").agg(
        F.sum("share").alias("size"), centre_node.alias("node")
    )
    centres = groups.filter(col("size") > 1).join(contents, "node")
    large_groups = store(
        centres.selectExpr(
            "leader", "size", "xxhash64(node) AS core", "content AS centre"
        ),
        "large-groups",
    )

    cores = store(
        _find_core_nodes(memberships, large_groups, contents, measure), "cores"
    )
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    core_links = join_lookup(cores, core_totals, ["core"]).selectExpr(
        "node", "root", "total - copies AS links"
    )
    return core_links.union(
        _compare_tiles(
            _assign_tiles(memberships, large_groups, cores, contents), measure
        )
    )


def _find_core_nodes(
    memberships: DataFrame,
    large_groups: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return ``node, copies, core`` for nodes within half the link distance of their largest group's centre."""

    @arrow_udf("double")
    def compare_to_centre(
        core: pa.Array, block_fraction: pa.Array, centre: pa.Array, content: pa.Array
    ) -> pa.Array:
        order = np.argsort(core.to_numpy())
        similarities = np.empty(len(core))
        chunk_starts = np.union1d(
            run_starts(core.to_numpy()[order]),
            run_starts(block_fraction.to_numpy()[order].cumsum() // 1),
        )
        for row_indices in np.split(order, chunk_starts[1:]):
            similarities[row_indices] = measure.similarity(
                centre.take(row_indices[:1]), content.take(row_indices)
            )[0]
        return pa.array(similarities)

    members = join_lookup(
        memberships, large_groups.select("leader", "size"), ["leader"]
    ).groupBy("node", "copies", "share")
    members = members.agg(F.max(struct("size", "leader"))["leader"].alias("leader"))
    with_centre = join_lookup(members.join(contents, "node"), large_groups, ["leader"])
    similarity = compare_to_centre.asNondeterministic()(
        "core", "share", "centre", "content"
    )
    scored = with_centre.select(
        "node", "copies", "core", similarity.alias("similarity")
    )
    return scored.filter(col("similarity") >= measure.halfway + ROUNDING_MARGIN).drop(
        "similarity"
    )


def _assign_tiles(
    memberships: DataFrame,
    large_groups: DataFrame,
    cores: DataFrame,
    contents: DataFrame,
) -> DataFrame:
    """Assign each membership to a ``block`` and replicate it, with its content, for each ``TILE_KEY`` of that block.

    A group's ``outer`` (non-core) blocks are numbered from 0 up, and its ``inner`` (core) blocks from -1 down.
    """
    memberships = memberships.join(
        cores.selectExpr("node", "core AS own_core"), "node", "left"
    )
    in_core = (col("own_core") == col("core")).eqNullSafe(True)
    layouts = (
        join_lookup(memberships, large_groups.select("leader", "core"), ["leader"])
        .groupBy("leader", "core")
        .agg(
            ceil(F.sum(col("share") * in_core.cast("int"))).alias("inner"),
            ceil(F.sum(col("share") * (~in_core).cast("int"))).alias("outer"),
        )
    )
    with_layout = join_lookup(
        memberships, store(layouts, "layouts"), ["leader"], "left"
    ).fillna({"inner": 0, "outer": 1})

    member_hash = xxhash64("node", "leader")
    num_inner = col("inner")
    num_outer = col("outer")
    replicated = (
        with_layout.filter(num_outer > 0)
        .join(contents, "node")
        .select(
            *("leader", "node", "copies", "content"),
            # Pairs within the same core are already counted, so mark them to be skipped.
            array_compact(array_append("earlier", col("own_core"))).alias("earlier"),
            when(in_core, -1 - pmod(member_hash, num_inner))
            .otherwise(pmod(member_hash, num_outer))
            .alias("block"),
            explode(
                sequence(when(in_core, 0).otherwise(-num_inner), num_outer - 1)
            ).alias("other"),
        )
    )
    tile_columns = {
        "left_block": least("block", "other"),
        "right_block": greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other")


def _compare_tiles(tiled: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            if link_batches := [
                links
                for tile in tiles
                if (links := _find_tile_links(tile, measure)) is not None
            ]:
                yield pa.concat_batches(link_batches)

    schema = tiled.selectExpr("node", "node AS root", "copies AS links").schema
    return (
        tiled.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "node")
        .mapInArrow(compare_partition, schema)
    )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete tiles in each sorted batch, buffering the last tile as it may continue in the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.unique(
            np.concatenate([run_starts(batch[name].to_numpy()) for name in TILE_KEY])
        )
        tiles = [batch[start:stop] for start, stop in pairwise([*starts, len(batch)])]
        pending = tiles[-1:]
        yield tiles[:-1]
    yield pending


def _find_tile_links(
    tile: pa.RecordBatch, measure: SimilarityMeasure
) -> pa.RecordBatch | None:
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side].to_numpy()) for side in TILE_KEY[1:]
    )
    is_new = (
        intersection_sizes(tile["earlier"].take(left), tile["earlier"].take(right)) == 0
    )
    if np.array_equal(left, right):
        is_new = np.triu(is_new, 1)
    if not is_new.any():
        return None

    left, right, is_new = (
        left[is_new.any(1)],
        right[is_new.any(0)],
        is_new[is_new.any(1)][:, is_new.any(0)],
    )
    is_linked = is_new & (
        measure.similarity(tile["content"].take(left), tile["content"].take(right))
        >= measure.threshold
    )
    if not is_linked.any():
        return None

    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(is_linked))
    )
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked_rows = np.flatnonzero(link_counts)
    roots = _find_component_roots(src, dst, len(tile))[linked_rows]
    columns = [
        tile["node"].take(linked_rows),
        tile["node"].take(roots),
        link_counts[linked_rows].astype(np.int64),
    ]
    return pa.record_batch(columns, names=["node", "root", "links"])


def _find_component_roots(
    nodes: np.ndarray, other: np.ndarray, count: int
) -> np.ndarray:
    roots = np.arange(count)
    while len(nodes):
        np.minimum.at(roots, np.maximum(nodes, other), np.minimum(nodes, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[nodes] != roots[other]
        nodes = roots[nodes[unmerged]]
        other = roots[other[unmerged]]
    return roots
