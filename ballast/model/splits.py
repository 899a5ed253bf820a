"""Assign tax returns to train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint, when

from ballast.operators.ranks import number_rows
from ballast.operators.selection import SEED, sampling_hash
from ballast.schema import KEY

FOLDS = 5
TEST_SPLIT_MODULUS = 5

# Out-of-time validation trains on years up to and including this one and tests on later years.
LAST_TRAIN_YEAR = 2021


def with_split(scored: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `split_name` and `fold_no` using exact stratification by class.

    Rows in each class get a pseudorandom order that depends only on the keys and the seed. The first 20% form the
    test split, and all rows are assigned to folds round-robin.
    """
    numbered = number_rows(
        scored.withColumn("draw", sampling_hash(KEY, seed)),
        ["draw", *KEY],
        "draw_no",
        ["at_risk"],
    )
    row_number = col("draw_no")
    return numbered.select(
        *scored.columns,
        when(row_number <= rint(col("group_size") / TEST_SPLIT_MODULUS), "test")
        .otherwise("train")
        .alias("split_name"),
        ((row_number - 1) % FOLDS + 1).cast("int").alias("fold_no"),
    )
