"""Top-N rows per group and deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from ballast.functions.expressions import ColumnOrName
from ballast.operators.frames import count_by
from ballast.operators.joins import broadcast_if_small

SEED = 42
SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Keep the top `count` rows of each group, numbered from 1 in `list_rank`. `order_by` must leave no ties.

    Spark limits each group before the shuffle, but every input task still emits its own candidates. These are first
    limited per salt bucket, so a group's final task sees at most SALT_BUCKETS * count rows regardless of task count.
    """

    def take_top_n(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("list_rank", row_number).filter(
            col("list_rank") <= count
        )

    top_per_salt = take_top_n(
        df.withColumn("salt", spark_partition_id() % SALT_BUCKETS), [*by, "salt"]
    )
    return take_top_n(top_per_salt.drop("salt", "list_rank"), by)


def sampling_hash(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniform, non-negative hash that depends only on the row's key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 1)


def sample_rows(
    df: DataFrame, by: Sequence[str], key: Sequence[str], count: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly `count` rows per group, or all if it has fewer, and add the group size as `match_count`.

    The sample is the rows with the lowest hashes. A first pass counts hashes by order of magnitude to find the
    cutoff. Only the rows up to that cutoff, at most about twice the sample size, are shuffled.
    """
    group_window = Window.partitionBy(*by)
    hashed = df.withColumn("draw", sampling_hash(key, seed))
    hashed = hashed.withColumn("magnitude", log2(col("draw") + 1.0).cast("int"))
    bucket_counts = count_by(hashed, [*by, "magnitude"], "size").withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("magnitude"))
            - col("size"),
            "match_count": F.sum("size").over(group_window),
        }
    )
    candidate_buckets = bucket_counts.filter(col("before") < count).drop(
        "size", "before"
    )
    candidates = hashed.join(broadcast_if_small(candidate_buckets), [*by, "magnitude"])
    numbered = candidates.withColumn(
        "draw_no", F.row_number().over(group_window.orderBy("draw", *key))
    )
    return numbered.filter(col("draw_no") <= count).drop("draw", "magnitude", "draw_no")
