"""Split groups of numeric values into ordered slices that each fit in one task.

Quantiles and ranks need each group sorted, but a skewed group can hold most of the data. An oversized group is
therefore split into value ranges, and ranges that are still too large are split again. Each pass is one scan that
shuffles only counts. In the end, every slice either fits in a task or holds a single repeated value and needs no
sorting, and its offset within the group is known.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    try_divide,
    when,
)

from ballast.functions.expressions import or_zero, row_sum
from ballast.operators.joins import broadcast_if_small
from ballast.session import broadcast_rows, get_max_task_rows
from ballast.sources.scratch import checkpoint

# Values are heavily skewed, so the first split is far finer than the group size alone would require. Within a range
# they are roughly uniform, so later splits give slices near the task size. Only those slices keep growing in number.
FIRST_RANGES_PER_TASK = 128
LATER_RANGES_PER_TASK = 3
MAX_RANGES = 4096


@dataclass(frozen=True)
class GroupSizeSplit:
    """Rows split into `small` groups that fit in one task and `large` groups that need slicing; None if there are none.

    A large group is identified by `large_key`, a numeric surrogate key that hashes faster than the group columns.
    `large_groups` maps each surrogate key to those columns. `small_rows` is the row count of `small`.
    """

    small: DataFrame | None
    small_rows: int
    large: DataFrame | None = None
    large_key: tuple[str, ...] = ()
    large_groups: DataFrame | None = None


@dataclass(frozen=True)
class SlicedValues:
    """Values tagged with their slice, and a table of slice metadata.

    The columns in `path` are the join key between the two. A slice has `size` values from `low` to `high`, out of
    `total` in its group, of which `before` are smaller. `oversized_count` slices have more than `limit` values; each
    of them holds one repeated value.
    """

    values: DataFrame
    slices: DataFrame
    path: list[str]
    slice_count: int
    oversized_count: int
    limit: int


def split_by_group_size(df: DataFrame, by: Sequence[str]) -> GroupSizeSplit:
    """Split rows by group size so that only oversized groups get sliced. Group keys must not be null."""
    limit = get_max_task_rows(df.sparkSession)
    if not by:
        row_count = df.count()
        return (
            GroupSizeSplit(df, row_count)
            if row_count <= limit
            else GroupSizeSplit(None, 0, df)
        )

    sizes = df.groupBy(*by).count()
    is_large = col("count") > limit
    large_count, small_rows = sizes.agg(
        count_if(is_large), or_zero(F.sum(when(~is_large, col("count"))))
    ).first()
    if not large_count:
        return GroupSizeSplit(df, small_rows)
    group_ids = checkpoint(
        sizes.filter(is_large).select(
            *by, monotonically_increasing_id().alias("group_no")
        )
    )
    large_groups = broadcast_if_small(group_ids, large_count)
    small_df = (
        df.join(large_groups, list(by), "left_anti").select(df.columns)
        if small_rows
        else None
    )
    return GroupSizeSplit(
        small_df,
        small_rows,
        df.join(large_groups, list(by)),
        ("group_no",),
        large_groups,
    )


def repartition_groups(df: DataFrame, by: Sequence[str], value_count: int) -> DataFrame:
    """Repartition by group so that each task sorts about `get_max_task_rows` of the `value_count` values.

    Spark sizes tasks by shuffle bytes and does not account for a task buffering its rows once per sort.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(value_count / (get_max_task_rows(spark) * cores))
    return df.repartition(task_waves * cores, *by) if by and task_waves > 1 else df


def slice_by_value(
    values: DataFrame, by: Sequence[str], wanted: Column | None = None
) -> SlicedValues:
    """Split each group into ordered slices of the `value` column. Group keys must not be null.

    Subslices that fail the `wanted` predicate are pruned from the slice table and not split further.
    """
    size = col("size")
    slice_stats = (
        count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        first("value", ignorenulls=True).alias("pivot"),
    )
    path = list(by)
    slices = (
        values.groupBy(path)
        .agg(*slice_stats)
        .withColumns({"before": lit(0).cast("bigint"), "total": size})
    )
    slices = checkpoint(slices)
    limit = _max_slice_size(slices)
    ranges_per_task = FIRST_RANGES_PER_TASK
    needs_split = (size > limit) & (col("low") < col("high"))
    while True:
        n_slices, n_oversized, n_to_split = slices.agg(
            count("*"), count_if(size > limit), count_if(needs_split)
        ).first()
        if not n_to_split:
            return SlicedValues(values, slices, path, n_slices, n_oversized, limit)

        part_col = f"part_{len(path) - len(by)}"
        scaled = _with_log_scale(slices.filter(needs_split), ranges_per_task / limit)
        assigned = values.join(broadcast_if_small(scaled, n_to_split), path, "left")
        assigned = assigned.withColumn(
            part_col, when(size.isNull(), 0).otherwise(_subslice_index())
        )
        subslices = (
            assigned.filter(size.isNotNull() & isnotnull("value"))
            .groupBy(*path, part_col)
            .agg(
                *slice_stats,
                first("before").alias("before"),
                first("total").alias("total"),
            )
            .withColumn(
                "before",
                col("before")
                + F.sum(size).over(Window.partitionBy(path).orderBy(part_col))
                - size,
            )
        )
        unsplit = slices.filter(~needs_split).withColumn(part_col, lit(0))
        slices = checkpoint(
            unsplit.unionByName(
                subslices if wanted is None else subslices.filter(wanted)
            )
        )
        values = assigned.select(*values.columns, part_col)
        path = [*path, part_col]
        ranges_per_task = LATER_RANGES_PER_TASK


def _max_slice_size(group_stats: DataFrame) -> int:
    """Return the per-task row limit, raised for very large inputs so that oversized slices can always be broadcast."""
    spark = group_stats.sparkSession
    max_slices = broadcast_rows(spark)
    value_count = group_stats.agg(or_zero(F.sum("size"))).first()[0]
    return max(get_max_task_rows(spark), value_count // max_slices if max_slices else 0)


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _with_log_scale(slices: DataFrame, ranges_per_value: float) -> DataFrame:
    """Define equal-width ranges for each slice on a signed log scale, which suits both ratios and monetary amounts."""
    origin = _signed_log(col("low"))
    n_ranges = least(lit(MAX_RANGES), col("size") * ranges_per_value)
    return slices.withColumns(
        {
            "origin": origin,
            "stretch": try_divide(n_ranges, _signed_log(col("high")) - origin),
        }
    )


def _subslice_index() -> Column:
    """Return a subslice index that is monotonically non-decreasing in `value`.

    In addition to the ranges, zero, the minimum, the maximum and an arbitrary pivot get their own subslices. This
    isolates frequent values and guarantees that every split makes progress.
    """
    value, low, high, pivot = map(col, ("value", "low", "high", "pivot"))
    range_index = or_zero(
        ((_signed_log(value) - col("origin")) * col("stretch")).try_cast("int")
    )
    boundary_checks = (
        value > low,
        value >= 0,
        value > 0,
        value >= pivot,
        value > pivot,
        value >= high,
    )
    return range_index + row_sum(check.cast("int") for check in boundary_checks)
