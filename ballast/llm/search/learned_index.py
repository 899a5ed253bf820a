"""Approximate nearest neighbour search using learned partitions.

1. Spark builds the exact k-NN graph of a bounded sample, which `partitioning` splits into balanced partitions.
2. A small classifier is trained on those partitions and assigns every row to its most probable one.
3. Held-out rows are searched by brute force against the whole table, to calibrate how many partitions a query must
   probe to reach the target recall.
4. Each query probes that many of its most probable partitions, whose rows are reranked by exact distance.

Rows are dropped if the id is null, or if the vector is null, empty, zero, has a null or non-finite component, or
differs from the most common dimension of the indexed vectors. Rows are deduplicated by id. Other columns are
ignored, and empty input returns no rows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, exists, explode, size

from ballast.llm.batches import make_batch_udf, to_list_array, lengths_to_offsets
from ballast.llm.search.partitioning import Router, Scaling, fit_router
from ballast.llm.search.reranking import brute_force_search, get_partition_sizes, rerank
from ballast.llm.search.vectors import (
    as_matrix,
    select_valid_vectors,
    get_most_common_dimension,
)
from ballast.operators.selection import SEED, sampling_hash, sample_rows
from ballast.sources.scratch import materialize

NEIGHBOURS = 10
TARGET_RECALL = 0.96
MAX_FIT_ROWS = 20_000
HELD_OUT_ROWS = 256
HELD_OUT_SHARE = 0.2
MIN_FIT_ROWS_PER_PARTITION = 50


@dataclass(frozen=True)
class LearnedIndex:
    """The indexed `rows` (vec_id, vector, partition), the `router` that assigned them, and the partition `sizes`.

    `recall` is the recall@k on the held-out rows, with k = `neighbours`, when probing `probes` partitions.
    """

    rows: DataFrame
    router: Router
    sizes: Mapping[int, int]
    neighbours: int
    probes: int
    recall: float


def build_index(
    df: DataFrame,
    neighbours: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    max_fit_rows: int = MAX_FIT_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Index every valid row, using a partitioning trained on a sample of at most `max_fit_rows` rows.

    The number of partitions is half the square root of the row count, capped by what the sample size supports.
    """
    vectors = materialize(_filter_nonzero_vectors(df, id_column, vector_column))
    dimension, row_count = get_most_common_dimension(vectors)
    vectors = vectors.filter(size("vector") == dimension)
    held_out_count = min(HELD_OUT_ROWS, int(HELD_OUT_SHARE * row_count))
    sample = materialize(
        sample_rows(vectors, [], ["vec_id"], held_out_count + max_fit_rows).select(
            "vec_id", "vector"
        )
    )
    held_out = materialize(
        sample.orderBy(sampling_hash(["vec_id"]), "vec_id").limit(held_out_count)
    )
    router = _train_router(
        sample.join(broadcast(held_out), "vec_id", "left_anti"), row_count, neighbours
    )

    partition_udf = make_batch_udf(
        lambda batch: pa.array(
            router.logits(as_matrix(batch)).argmax(axis=1), pa.int32()
        ),
        "int",
    )
    indexed = materialize(vectors.withColumn("partition", partition_udf("vector")))
    probes, recall = router.weights.shape[1], 1.0
    if held_out_count:
        required_probes = _count_required_probes(held_out, indexed, router, neighbours)
        probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
        recall = float(np.mean(required_probes <= probes))
    return LearnedIndex(
        indexed, router, get_partition_sizes(indexed), neighbours, probes, recall
    )


def nearest_neighbours(
    index: LearnedIndex,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return approximate nearest neighbours as query_id, rank (1-based), vec_id and score (exact Euclidean distance).

    Ties are broken by smaller id, and self-matches are excluded. A query probes extra partitions if its first
    `index.probes` contain too few rows, so it gets `index.neighbours` results unless the table has fewer.
    """
    sizes = np.array(
        [
            index.sizes.get(partition, 0)
            for partition in range(index.router.weights.shape[1])
        ]
    )
    route_udf = make_batch_udf(
        partial(_route_queries, index.router, sizes, index.probes, index.neighbours),
        "array<int>",
    )
    query_df = _filter_nonzero_vectors(queries, id_column, vector_column).toDF(
        "query_id", "query"
    )
    routed = query_df.filter(
        size("query") == len(index.router.scaling.centre)
    ).withColumn("route", route_udf("query"))
    probes = materialize(routed).select(
        "query_id", "query", explode("route").alias("partition")
    )
    return rerank(probes, index.rows, index.sizes, index.neighbours)


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )


def _train_router(sample: DataFrame, row_count: int, neighbours: int) -> Router:
    table = sample.toArrow().sort_by("vec_id")
    if not len(table):
        return Router(Scaling(np.empty(0), 1.0), np.zeros((1, 1)))
    num_partitions = max(
        1,
        min(round(math.sqrt(row_count) / 2), len(table) // MIN_FIT_ROWS_PER_PARTITION),
    )
    graph = (
        brute_force_search(sample, sample, neighbours)
        .select("query_id", "vec_id")
        .toArrow()
    )
    edges = np.searchsorted(
        table["vec_id"].to_numpy(),
        np.column_stack([ids.to_numpy() for ids in graph.columns]),
    )
    return fit_router(as_matrix(table["vector"]), edges, num_partitions, SEED)


def _count_required_probes(
    held_out: DataFrame, indexed: DataFrame, router: Router, neighbours: int
) -> np.ndarray:
    """Return the number of partitions each held-out row must probe to find each of its true neighbours."""
    ground_truth = brute_force_search(held_out, indexed, neighbours).select(
        "query_id", "vec_id"
    )
    targets = (
        indexed.join(broadcast(materialize(ground_truth)), "vec_id")
        .select("query_id", "partition")
        .toArrow()
    )
    queries = held_out.toArrow().sort_by("vec_id")
    partition_ranks = np.argsort(router.routes(as_matrix(queries["vector"])), axis=1)
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), targets["query_id"].to_numpy()
    )
    return partition_ranks[query_indices, targets["partition"].to_numpy()] + 1


def _route_queries(
    router: Router, sizes: np.ndarray, probes: int, neighbours: int, queries: pa.Array
) -> pa.Array:
    routes = router.routes(as_matrix(queries))
    preceding_rows = np.cumsum(sizes[routes], axis=1) - sizes[routes]
    is_probed = ((np.arange(len(sizes)) < probes) | (preceding_rows <= neighbours)) & (
        sizes[routes] > 0
    )
    return to_list_array(
        routes[is_probed].astype(np.int32), lengths_to_offsets(is_probed.sum(axis=1))
    )
