"""Word embedding training and nearest-neighbour search.

The embeddings are a low-rank factorisation of the positive pointwise mutual information (PPMI) matrix, which skip-gram
training factorises implicitly (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization", 2014).
Counts and vectors remain distributed throughout, so the vocabulary size is not limited.

The vocabulary is partitioned into strips. The co-occurrence counts between two strips are compressed into one row, a
cell. Strips are grouped into bands, and the cells between two bands form a tile, which one task multiplies by the
vectors of those two bands.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.columns import unit_hash
from clickloom.functions.text import tokenize
from clickloom.functions.vectors import dot
from clickloom.jobs.ml.arrays import compress_array, decompress_array
from clickloom.jobs.ml.samples import SEED
from clickloom.jobs.ml.word_blocks import map_blocks, to_blocks
from clickloom.operators.ranking import top_k, with_index
from clickloom.plans.layout import ensure_min_parallelism
from clickloom.plans.scratch import WorkingTables, store

# These limits count individual co-occurrences, so they also bound the number of distinct word pairs.
MEETINGS_PER_CELL = 4_000_000
COOCCURRENCES_PER_TILE = 200_000_000

# ``steps`` holds the sorted, delta-encoded offsets of a cell's pairs and ``counts`` their counts, both compressed.
_CELL_SCHEMA = "strip bigint, other_strip bigint, steps binary, counts binary"


@dataclass(frozen=True)
class _Grid:
    """Partitioning scheme for the symmetric co-occurrence matrix. Only the strict upper triangle is stored.

    A word's ``id`` is its strip index times ``width``, plus its offset within the strip.
    """

    bands: int
    strips: int
    width: int

    @classmethod
    def sized(cls, words: int, n_cooccurrences: int, n_cores: int) -> "_Grid":
        bands = math.isqrt(
            2 * max(n_cores, math.ceil(n_cooccurrences / COOCCURRENCES_PER_TILE))
        )
        strips = bands * max(
            1, math.ceil(math.sqrt(2 * n_cooccurrences / MEETINGS_PER_CELL) / bands)
        )
        return cls(bands, strips, words // strips + 1)

    def id_of(self, rank: Column) -> Column:
        """Map a frequency rank to a word ID, assigning strips round-robin to balance their pair counts."""
        return rank % self.strips * self.width + floor(rank / self.strips)

    def tile_of(self, strip: Column, other_strip: Column) -> Column:
        return _unordered_pair_index(strip % self.bands, other_strip % self.bands)


def train_word_vectors(
    documents: DataFrame,
    size: int = 6,
    min_count: int = 5,
    window: int = 2,
    iterations: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Return ``word, embedding`` for every token that occurs at least ``min_count`` times across ``text``.

    Tokens are lower-cased sequences of letters. A word's context is the ``window`` words on either side.
    A word with no positive PMI with any other word gets a zero vector.
    """
    spark = documents.sparkSession
    texts = ensure_min_parallelism(documents.select("text")).withColumn(
        "title", monotonically_increasing_id()
    )
    with WorkingTables(spark) as tables:
        blocks = tables.store(
            to_blocks(texts.select("title", explode(tokenize("text")).alias("word"))),
            "texts",
        )
        block_counts = blocks.select(
            inline(arrays_zip("words", "uses")).alias("word", "uses")
        )
        word_counts = tables.store(
            block_counts.groupBy("word").agg(F.sum("uses").alias("count")),
            "word-counts",
        )
        n_tokens = word_counts.agg(F.sum("count")).first()[0] or 1
        frequent_words = word_counts.filter(col("count") >= min_count)
        grid = _Grid.sized(
            frequent_words.count(),
            n_tokens * window,
            spark.sparkContext.defaultParallelism,
        )
        ranked = with_index(frequent_words, [-col("count"), "word"], "rank")
        vocabulary = tables.store(
            ranked.select("word", "count", grid.id_of(col("rank")).alias("id")),
            "vocabulary",
        )
        cells = tables.store(
            _count_cooccurrences(blocks, vocabulary, grid, window), "word-pairs"
        )
        tables.drop("texts", "word-counts")

        # Subspace iteration: under repeated multiplication, a random basis converges to the dominant eigenspace.
        dim_cols = [f"x{dim}" for dim in range(size)]
        random_init = (
            (unit_hash([xxhash64("word"), lit(dim)], seed) - 0.5).alias(dim)
            for dim in dim_cols
        )
        vectors = vocabulary.select("id", "count", *random_init)
        for _ in range(iterations):
            next_vectors = _multiply_ppmi_matrix(
                cells,
                _orthonormalize(vectors, dim_cols),
                dim_cols,
                grid,
                2 * window / n_tokens,
            )
            vectors = tables.store(next_vectors, "word-axes")
        embeddings = vocabulary.join(vectors.drop("count"), "id", "left").fillna(
            0.0, dim_cols
        )
        return store(
            embeddings.select("word", array(dim_cols).alias("embedding")), "embeddings"
        )


def _unordered_pair_index(index: Column, other: Column) -> Column:
    """Map an unordered pair of non-negative integers, possibly equal, to a contiguous zero-based index."""
    larger = greatest(index, other)
    return (shiftright(larger * (larger + 1), 1) + least(index, other)).cast("int")


def _count_cooccurrences(
    blocks: DataFrame, vocabulary: DataFrame, grid: _Grid, window: int
) -> DataFrame:
    """Count co-occurrences of distinct words across all blocks, returning one row per cell."""
    count_block = partial(_count_block_cooccurrences, grid=grid, window=window)
    partial_counts = map_blocks(
        blocks, vocabulary.select("word", "id"), count_block, _CELL_SCHEMA
    )
    keyed_counts = partial_counts.withColumn(
        "cell", _unordered_pair_index(col("strip"), col("other_strip"))
    )
    by_cell = keyed_counts.repartitionById(
        math.comb(grid.strips + 1, 2), "cell"
    ).groupBy("cell")
    return by_cell.applyInArrow(_sum_cell_counts, _CELL_SCHEMA)


def _count_block_cooccurrences(
    block: dict, vocabulary: pa.Table, grid: _Grid, window: int
) -> pa.Table:
    doc_ids, tokens = (
        decompress_array(block[name]).to_numpy() for name in ("title", "word")
    )
    # Out-of-vocabulary words form no pairs, but still occupy a position in the context window.
    ids = np.full(tokens.max() + 1, -1)
    ids[vocabulary["position"].to_numpy()] = vocabulary["id"].to_numpy()
    # A pair's key is its cell index times the cell size, plus its offset within the cell.
    cell_size = grid.width**2
    strips, offsets = np.divmod(ids, grid.width)
    row_keys = strips * grid.strips * cell_size + offsets * grid.width
    col_keys = strips * cell_size + offsets

    def get_pair_keys(distance: int) -> np.ndarray:
        left = tokens[:-distance]
        right = tokens[distance:]
        row_words, col_words = np.where(
            ids[left] < ids[right], (left, right), (right, left)
        )
        is_valid_pair = (
            (ids[row_words] >= 0)
            & (row_words != col_words)
            & (doc_ids[:-distance] == doc_ids[distance:])
        )
        return row_keys[row_words[is_valid_pair]] + col_keys[col_words[is_valid_pair]]

    keys, counts = np.unique(
        np.concatenate([get_pair_keys(distance) for distance in range(1, window + 1)]),
        return_counts=True,
    )
    cells, starts = np.unique(keys // cell_size, return_index=True)
    cell_slices = [slice(start, end) for start, end in zip(starts, [*starts[1:], None])]
    return pa.table(
        {
            "strip": cells // grid.strips,
            "other_strip": cells % grid.strips,
            "steps": pa.array(
                [
                    compress_array(np.diff(keys[cell_slice] % cell_size, prepend=0))
                    for cell_slice in cell_slices
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress_array(counts[cell_slice]) for cell_slice in cell_slices],
                pa.binary(),
            ),
        }
    )


def _sum_cell_counts(pieces: pa.Table) -> pa.Table:
    offsets = np.concatenate(
        [decompress_array(deltas).to_numpy().cumsum() for deltas in pieces["steps"]]
    )
    counts = np.concatenate(
        [decompress_array(counts).to_numpy() for counts in pieces["counts"]]
    )
    order = np.argsort(offsets, kind="stable")
    offsets, starts = np.unique(offsets[order], return_index=True)
    compressed = {
        "steps": [compress_array(np.diff(offsets, prepend=0))],
        "counts": [compress_array(np.add.reduceat(counts[order], starts))],
    }
    return pa.table(
        {
            "strip": pieces["strip"][:1],
            "other_strip": pieces["other_strip"][:1],
            **compressed,
        }
    )


def _multiply_ppmi_matrix(
    cells: DataFrame,
    vectors: DataFrame,
    dim_cols: list[str],
    grid: _Grid,
    expected_rate: float,
) -> DataFrame:
    """Multiply the PPMI matrix by ``vectors``, which has the columns ``id, count`` and ``dim_cols``.

    The expected co-occurrence count of two independent words is ``expected_rate`` times the product of their counts.
    """
    word_strip = floor(col("id") / grid.width)
    word_tiles = array(
        *(grid.tile_of(word_strip, lit(band)) for band in range(grid.bands))
    )
    tiled_cells = cells.withColumn(
        "tile", grid.tile_of(col("strip"), col("other_strip"))
    )
    cells_by_tile, vectors_by_tile = (
        df.repartitionById(math.comb(grid.bands + 1, 2), "tile").groupBy("tile")
        for df in (tiled_cells, vectors.withColumn("tile", explode(word_tiles)))
    )
    schema = ", ".join(
        ["id bigint, count bigint", *(f"{dim} double" for dim in dim_cols)]
    )
    partial_products = cells_by_tile.cogroup(vectors_by_tile).applyInArrow(
        lambda tile, words: _multiply_tile(
            tile, words.sort_by("id"), dim_cols, grid.width, expected_rate
        ),
        schema,
    )
    return partial_products.groupBy("id", "count").agg(
        *(F.sum(dim).alias(dim) for dim in dim_cols)
    )


def _multiply_tile(
    cells: pa.Table,
    words: pa.Table,
    dim_cols: list[str],
    width: int,
    expected_rate: float,
) -> pa.Table:
    """Compute one tile's partial product. ``words`` must hold every word in the tile's bands, sorted by ID."""
    ids = words["id"].to_numpy()
    word_counts = words["count"].to_numpy().astype(float)
    factors = [words[dim].to_numpy() for dim in dim_cols]
    sums = np.zeros((len(dim_cols), len(words)))
    for *strips, deltas, pair_counts in zip(
        cells["strip"], cells["other_strip"], cells["steps"], cells["counts"]
    ):
        offsets = np.divmod(decompress_array(deltas).to_numpy().cumsum(), width)
        rows, cols = (
            np.searchsorted(ids, strip.as_py() * width) + offset
            for strip, offset in zip(strips, offsets)
        )
        pmi = np.log(
            decompress_array(pair_counts).to_numpy()
            / (word_counts[rows] * word_counts[cols] * expected_rate)
        )
        ppmi = pmi.clip(min=0).astype(np.float32)
        for factor, total in zip(factors, sums):
            np.add.at(total, rows, ppmi * factor[cols])
            np.add.at(total, cols, ppmi * factor[rows])
    return pa.table({"id": ids, "count": words["count"], **dict(zip(dim_cols, sums))})


def _orthonormalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Replace ``dim_cols`` with an orthonormal basis of their span. Only the Gram matrix is collected to the driver."""
    gram_entries = vectors.agg(
        *(zeroifnull(F.sum(col(a) * col(b))) for a, b in product(dim_cols, dim_cols))
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(gram_entries, (len(dim_cols), len(dim_cols)))
    )
    transform = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    basis = (
        reduce(
            add, (col(dim) * float(weight) for dim, weight in zip(dim_cols, weights))
        )
        for weights in transform.T
    )
    return vectors.select(
        "id", "count", *(column.alias(dim) for column, dim in zip(basis, dim_cols))
    )


def find_nearest_words(
    word_vectors: DataFrame, word: str, places: int = 30
) -> DataFrame:
    """Return the words nearest to ``word`` by cosine similarity, as ``place, word, similarity, embedding``.

    The result is empty if ``word`` has no embedding.
    """
    target = word_vectors.filter(col("word") == word).select("embedding").scalar()
    candidates = (
        word_vectors.filter(col("word") != word)
        .withColumn("target", target)
        .filter(isnotnull("target"))
    )
    norm_product = sqrt(dot("embedding", "embedding") * dot("target", "target"))
    scored = candidates.select(
        "word",
        try_divide(dot("embedding", "target"), norm_product).alias("similarity"),
        "embedding",
    )
    return top_k(
        scored.filter(isnotnull("similarity")), [-col("similarity"), "word"], places
    )
