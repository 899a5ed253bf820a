"""Rerank the rows in each query's probed partitions by exact Euclidean distance."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, lit

from ballast.functions.expressions import map_lookup
from ballast.llm.search.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    top_k_per_query,
    assign_partition,
    every,
    compute_num_partitions,
    search_tiles,
)

_QUERY_BATCH_SIZE = 128
# Tolerance relative to the squared norms, well above the rounding error of distances derived from inner products.
_ROUNDING_MARGIN = 1e-11


def get_partition_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty `partition`."""
    return dict(df.groupBy("partition").count().collect())


def rerank(
    probes: DataFrame,
    indexed: DataFrame,
    partition_sizes: Mapping[int, int],
    count: int,
) -> DataFrame:
    """Return the nearest `indexed` rows (vec_id, vector, partition) for `probes` (query_id, query, partition).

    Large partitions are split into shards, and the queries of heavily probed partitions are split into blocks.
    """

    def get_num_splits(row_counts: Mapping[int, int], rows_per_split: int) -> Column:
        split_counts = {-1: 1} | {
            partition: compute_num_partitions(size, rows_per_split)
            for partition, size in row_counts.items()
        }
        return map_lookup("partition", split_counts)

    num_shards = get_num_splits(partition_sizes, SHARD_ROWS)
    num_blocks = get_num_splits(get_partition_sizes(probes), BLOCK_ROWS)
    queries = probes.withColumn(
        "block", assign_partition("query_id", num_blocks)
    ).withColumn("shard", every(0, num_shards))
    candidates = indexed.withColumn(
        "shard", assign_partition("vec_id", num_shards)
    ).withColumn("block", every(0, num_blocks))
    results = search_tiles(
        queries,
        candidates,
        ["partition", "shard", "block"],
        partial(_find_nearest, count=count),
        "double",
    )
    return top_k_per_query(results, asc("score"), count)


def brute_force_search(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Return the exact nearest neighbours of `queries` by searching all `vectors` as a single index partition.

    Both inputs must have vec_id and vector columns.
    """
    probes = queries.select(
        col("vec_id").alias("query_id"), col("vector").alias("query")
    )
    indexed = vectors.select("vec_id", "vector", lit(0).alias("partition"))
    return rerank(
        probes.withColumn("partition", lit(0)), indexed, {0: vectors.count()}, count
    )


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist all possible nearest neighbours with a matrix product, then rank them by directly computed distance."""
    query_ids = queries["query_id"].to_numpy()
    query_vectors = as_matrix(queries["query"])
    ids = candidates["vec_id"].to_numpy()
    points = as_matrix(candidates["vector"])
    squared_norms = (points**2).sum(axis=1)
    # Shortlist one extra candidate to allow for a self-match.
    cutoff_index = min(count, len(points) - 1)
    top_ids, top_distances = [], []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_estimates = squared_norms - 2 * query_vectors[batch] @ points.T
        for query_id, query, estimates in zip(
            query_ids[batch], query_vectors[batch], batch_estimates, strict=True
        ):
            margin = _ROUNDING_MARGIN * (squared_norms + query @ query)
            is_too_far = (
                estimates - margin
                > np.partition(estimates + margin, cutoff_index)[cutoff_index]
            )
            shortlist = np.flatnonzero(~is_too_far & (ids != query_id))
            distances = np.sqrt(((points[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[shortlist], distances))[:count]
            top_ids.append(ids[shortlist[top_k]])
            top_distances.append(distances[top_k])
    return (
        np.repeat(query_ids, [*map(len, top_ids)]),
        np.concatenate(top_ids),
        np.concatenate(top_distances),
    )
