"""Percentile ranks, row numbers and running totals that never process an unbounded group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from ballast.functions.expressions import ColumnOrName, or_zero
from ballast.operators.frames import unpivot_metrics_by_index, union_all
from ballast.operators.joins import join_results, broadcast_if_small
from ballast.operators.slices import (
    repartition_groups,
    slice_by_value,
    split_by_group_size,
)
from ballast.sources.scratch import materialize


def percentile_ranks(
    df: DataFrame, ranks: Mapping[str, str], key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add percentile ranks, per group or across all rows. `ranks` maps each output name to its source column.

    A percentile is the 1-based ascending rank, averaged over ties, divided by the number of values.
    Nulls are not counted and get no rank. `key` must be unique, and neither it nor `by` may contain nulls.
    """
    if not by:
        return _rank_in_slices(df, ranks, key, by)
    split = split_by_group_size(df, by)
    results = []
    if split.small is not None:
        results.append(
            _rank_whole_groups(
                repartition_groups(split.small, by, split.small_rows * len(ranks)),
                ranks,
                by,
            )
        )
    if split.large is not None:
        results.append(
            _rank_in_slices(split.large, ranks, key, split.large_key).drop(
                *split.large_key
            )
        )
    return union_all(results)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, along with `group_size`.

    `order_by` must leave no ties within a group, and `by` must not contain nulls. Rows are range-partitioned and
    sorted, then the positions within each partition are offset by the row counts of the preceding partitions.
    """
    partitioned = _range_partition_and_sort(df, order_by, by)
    return _with_range_offsets(partitioned, by, output_col).drop("range_no", "position")


def running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `amount_col` and its `group_total`, plus a `row_no` computed as in `number_rows`."""
    partitioned = _range_partition_and_sort(df, order_by, by)
    running_window = (
        Window.partitionBy(*by, "range_no")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = _with_range_offsets(partitioned, by, "row_no", amount_col)
    totals = with_offsets.withColumn(
        output_col, col("amount_before") + F.sum(amount_col).over(running_window)
    )
    return totals.drop("range_no", "position", "amount_before")


def _mean_rank(value_col: str, group_window: WindowSpec) -> Column:
    """Average the first and last rank of a value. A count over a range frame includes ties, so it gives the last."""
    ordered_window = group_window.orderBy(asc_nulls_last(value_col))
    return (rank().over(ordered_window) + count("*").over(ordered_window)) / 2


def _rank_whole_groups(
    df: DataFrame, ranks: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute percentile ranks with window functions, using a single shuffle for all metrics."""
    window = Window.partitionBy(*by)
    return df.withColumns(
        {
            name: when(
                isnotnull(metric),
                _mean_rank(metric, window) / count(metric).over(window),
            )
            for name, metric in ranks.items()
        }
    )


def _rank_in_slices(
    df: DataFrame, ranks: Mapping[str, str], key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute percentile ranks by sorting within slices, which shuffles the values once.

    A value with too many duplicates for one task is ranked from its counts alone and excluded from that shuffle.
    """
    values = unpivot_metrics_by_index(df, ranks.values(), [*key, *by]).filter(
        isnotnull("value")
    )
    sliced = slice_by_value(values, [*by, "metric_no"])

    def rank_values(
        slice_values: DataFrame, slices: DataFrame, rank_in_slice: Column
    ) -> DataFrame:
        joined = slice_values.join(slices, sliced.path)
        return joined.select(
            *key,
            "metric_no",
            ((col("before") + rank_in_slice) / col("total")).alias("pctile")
        )

    results, to_sort = [], sliced.values
    if sliced.oversized_count:
        oversized = broadcast_if_small(
            sliced.slices.filter(col("size") > sliced.limit), sliced.oversized_count
        )
        results.append(rank_values(sliced.values, oversized, (col("size") + 1) / 2))
        to_sort = sliced.values.join(oversized, sliced.path, "left_anti")
    # Put the most granular key first so that the sort resolves most comparisons on its first column.
    mean_rank = _mean_rank("value", Window.partitionBy(sliced.path[::-1]))
    ranked = union_all(
        [
            *results,
            rank_values(
                to_sort,
                broadcast_if_small(sliced.slices, sliced.slice_count),
                mean_rank,
            ),
        ]
    )

    pivot_cols = (
        F.max(when(ranked.metric_no == i, ranked.pctile)).alias(name)
        for i, name in enumerate(ranks)
    )
    # A row's ranks come from different tasks, so partial aggregation before this shuffle would not help.
    return join_results(
        df, ranked.repartition(*key).groupBy(*key).agg(*pivot_cols), key
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, then materialize: range bounds are sampled, and two passes must see the same ones."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_cols = {
        "range_no": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _with_range_offsets(
    df: DataFrame, by: Sequence[str], row_num_col: str, amount_col: str | None = None
) -> DataFrame:
    keys = [*by, "range_no"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_count = count("*")
    offsets = [
        (
            or_zero(F.sum(row_count).over(preceding_window)) + 1 - F.min("position")
        ).alias(row_num_col),
        F.sum(row_count).over(group_window).alias("group_size"),
    ]
    if amount_col:
        offsets.append(
            or_zero(F.sum(F.sum(amount_col)).over(preceding_window)).alias(
                "amount_before"
            )
        )
        offsets.append(F.sum(F.sum(amount_col)).over(group_window).alias("group_total"))
    with_offsets = df.join(broadcast_if_small(df.groupBy(keys).agg(*offsets)), keys)
    return with_offsets.withColumn(row_num_col, col(row_num_col) + col("position"))
