"""Shared vector search helpers: vector validation, tiling of queries and candidates, and merging per-tile results.

Neither side of a search is broadcast. Candidates are hash-partitioned into shards and queries into blocks, and a
task processes one tile (a shard and a block) at a time.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ballast.functions.expressions import is_true

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `vec_id` and `vector` (as doubles) for rows with a non-null id and a non-empty vector of finite values.

    Rows are deduplicated by id, keeping the lexicographically smallest valid vector.
    """
    vectors = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    )
    vectors = vectors.toDF("vec_id", "vector").dropna()
    valid_df = vectors.filter(
        (size("vector") > 0) & forall("vector", lambda x: is_true(F.abs(x) < math.inf))
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension and its row count, breaking ties by smaller dimension."""
    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    return tuple(dimension_counts.orderBy(desc("count"), "length").first() or (0, 0))


def compute_num_partitions(row_count: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for about `rows_per_partition` rows each, with a minimum of one."""
    return max(1, math.ceil(row_count / rows_per_partition))


def assign_partition(id_column: str, num_partitions: Column | int) -> Column:
    """Hash an id to a 0-based partition number."""
    return pmod(xxhash64(id_column), lit(num_partitions)).cast("int")


def every(start: Column | int, end: Column | int) -> Column:
    """Explode into one row per partition number in the range [`start`, `end`)."""
    return explode(sequence(lit(start).cast("int"), lit(end - 1).cast("int")))


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    tile_keys: Sequence[str],
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    score_type: str,
) -> DataFrame:
    """Apply `search_fn` to each tile that has both queries and candidates, returning query_id, vec_id and score."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.from_numpy_dtype(score_type),
        }
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_candidates):
            return schema.empty_table()
        return pa.table(list(search_fn(tile_queries, tile_candidates)), schema=schema)

    tiles = queries.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(results: DataFrame, order_by: Column, count: int) -> DataFrame:
    """Return the top `count` rows per query with a 1-based `rank`, breaking ties by smaller vec_id."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one vector per row."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
