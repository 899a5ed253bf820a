"""Exact top-k search by integer inner product, with a ball tree per shard.

Shards are searched in waves of geometrically increasing size. After each wave, every query's current k-th best score
is passed to all shards in the next wave as a lower bound for pruning. Rows are sharded randomly, so each wave finds
few better rows, and the shuffle volume per query grows only logarithmically with the table size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, desc, lit, rint, size, transform

from ballast.llm.search.ball_tree import NO_SCORE, BallTree
from ballast.llm.search.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    top_k_per_query,
    assign_partition,
    every,
    select_valid_vectors,
    compute_num_partitions,
    search_tiles,
    get_most_common_dimension,
)
from ballast.sources.scratch import materialize

SCALE = 256
WAVE_GROWTH = 8

# Inner products cannot overflow 64 bits when both vectors have a squared norm below this limit.
_MAX_SQUARED_LENGTH = 9e18


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `count` top candidates per query as query_id, rank (1-based), vec_id and score.

    Each component x is quantised to floor(scale * x). Ties are broken by smaller id, and self-matches are excluded.
    Rows are dropped if the id is null, or if the vector is null, empty, has a null or non-finite component, differs
    from the most common candidate dimension, or is large enough to overflow a score. Rows are deduplicated by id.
    Other columns are ignored, and empty input returns no rows.
    """
    points = materialize(
        _quantise_vectors(
            select_valid_vectors(candidates, id_column, vector_column), scale
        )
    )
    dimension, point_count = get_most_common_dimension(points)
    query_df = _quantise_vectors(
        select_valid_vectors(queries, id_column, vector_column), scale
    ).filter(size("vector") == dimension)
    query_df = materialize(query_df.toDF("query_id", "query"))
    num_shards = compute_num_partitions(point_count, shard_rows)
    num_blocks = compute_num_partitions(query_df.count(), block_rows)
    points = points.filter(size("vector") == dimension).withColumn(
        "shard", assign_partition("vec_id", num_shards)
    )
    query_df = query_df.withColumn("block", assign_partition("query_id", num_blocks))

    def search_wave(bounded_queries: DataFrame, start: int, end: int) -> DataFrame:
        tile_points = points.filter(col("shard").between(start, end - 1)).withColumn(
            "block", every(0, num_blocks)
        )
        tile_queries = bounded_queries.withColumn("shard", every(start, end))
        return search_tiles(
            tile_queries,
            tile_points,
            ["shard", "block"],
            partial(_search_shard, count=count),
            "long",
        )

    top_k = top_k_per_query(
        search_wave(query_df.withColumn("floor", lit(None).cast("long")), 0, 1),
        desc("score"),
        count,
    )
    next_shard = 1
    while next_shard < num_shards:
        top_k = materialize(top_k)
        min_scores = top_k.filter(col("rank") == count).select(
            "query_id", col("score").alias("floor")
        )
        end = min(next_shard * WAVE_GROWTH, num_shards)
        wave_results = search_wave(
            query_df.join(min_scores, "query_id", "left"), next_shard, end
        )
        top_k = top_k_per_query(
            top_k.drop("rank").unionByName(wave_results), desc("score"), count
        )
        next_shard = end
    return top_k


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Scale and floor each component, dropping vectors that could overflow a score.

    Uses doubles, which represent every permitted component exactly and do not raise on larger ones.
    """
    scaled = transform("vector", lambda x: x * scale)
    quantised = vectors.withColumn(
        "vector", transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("int"))
    )
    return quantised.filter(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )


def _search_shard(
    queries: pa.Table, points: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tree = BallTree(points["vec_id"].to_numpy(), as_matrix(points["vector"]))
    query_ids = queries["query_id"].to_numpy()
    min_scores = queries["floor"].fill_null(NO_SCORE).to_numpy()
    result = tree.search(query_ids, as_matrix(queries["query"]), min_scores, count)
    rows, cols = np.nonzero(result.scores > NO_SCORE)
    return query_ids[rows], result.ids[rows, cols], result.scores[rows, cols]
