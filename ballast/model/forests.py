"""Vectorised random forest inference that evaluates one tree at a time over a batch of rows.

Spark ML evaluates all trees for one row at a time. A deep forest is far larger than the CPU cache, so nearly every
step is a cache miss, whereas a single tree fits in cache. The probabilities are bit-identical to Spark ML's.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, try_divide, when, zeroifnull

from ballast.sources.scratch import new_scratch_path

# Filtering out rows that have reached a leaf costs more than a traversal step, so it is done only every few levels.
LEVELS_PER_PASS = 4


def build_forest_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Callable[[Column], Column]:
    """Build a UDF that maps an array of continuous features to a binary forest's positive-class probability."""
    trees = spark.sparkContext.broadcast(_extract_node_arrays(spark, forest))
    num_features = forest.numFeatures

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        num_rows = len(features)
        feature_values = (
            features.flatten().to_numpy().reshape(num_rows, num_features).T.ravel()
        )
        votes = np.zeros((num_rows, 2))
        for (
            feature_indices,
            thresholds,
            children,
            is_internal,
            class_probabilities,
        ) in trees.value:
            offsets = feature_indices * num_rows
            current_nodes = np.zeros(num_rows, np.int64)
            active_rows = np.arange(num_rows)
            while active_rows.size:
                nodes = current_nodes.take(active_rows)
                for _ in range(LEVELS_PER_PASS):
                    goes_left = feature_values.take(
                        offsets.take(nodes) + active_rows
                    ) <= thresholds.take(nodes)
                    nodes = children.take(nodes + nodes + goes_left)
                current_nodes[active_rows] = nodes
                active_rows = active_rows.compress(is_internal.take(nodes))
            votes += class_probabilities.take(current_nodes, axis=0)
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    return predict_probability


def _extract_node_arrays(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[tuple[np.ndarray, ...]]:
    """Save the forest and read each tree's node arrays. Children are (right, left) pairs; a leaf points to itself."""
    model_path = new_scratch_path(spark, "forest")
    forest.save(model_path)
    is_internal = col("leftChild") >= 0
    weights = col("impurityStats")
    saved_nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = saved_nodes.select(
        "treeID",
        "id",
        is_internal.alias("is_inner"),
        when(is_internal, col("split.featureIndex")).otherwise(0).alias("feature"),
        when(is_internal, get("split.leftCategoriesOrThreshold", 0))
        .otherwise(0)
        .alias("threshold"),
        *(
            when(is_internal, col(child)).otherwise(col("id")).alias(child)
            for child in ("rightChild", "leftChild")
        ),
        *(
            zeroifnull(try_divide(weights[label], weights[0] + weights[1])).alias(
                f"share_{label}"
            )
            for label in (0, 1)
        ),
    )
    return [
        (
            tree.feature.to_numpy(np.int64),
            tree.threshold.to_numpy(),
            tree[["rightChild", "leftChild"]].to_numpy(np.int64).ravel(),
            tree.is_inner.to_numpy(),
            np.column_stack([tree.share_0, tree.share_1]),
        )
        for _, tree in nodes.toArrow()
        .to_pandas()
        .sort_values(["treeID", "id"])
        .groupby("treeID")
    ]
