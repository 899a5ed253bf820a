"""Compute histograms, box plot statistics and quantile bins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ballast.functions.expressions import is_true, or_zero, row_sum
from ballast.operators.frames import count_by, unpivot_metrics
from ballast.operators.joins import broadcast_if_small
from ballast.operators.quantiles import exact_quantiles
from ballast.sources.scratch import checkpoint

BOX_QUARTILES = {"q1": 250, "median_value": 500, "q3": 750}
BOX_COLUMNS = (
    "value_count",
    *BOX_QUARTILES,
    "whisker_low",
    "whisker_high",
    "outlier_count",
)
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def histograms(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count `value` per `metric` in equal-width bins, including empty bins.

    `ranges` has one row per histogram: its `metric`, `low`, `high`, number of `bins`, and any other identifying
    columns. Out-of-range values are clamped. Bins include their lower edge; the last also includes its upper edge.
    A zero-width range is widened by 0.5 on each side.
    """
    keys = [name for name in ranges.columns if name not in ("low", "high", "bins")]
    low, high, num_bins, start, stop, bin_no = map(
        col, ("low", "high", "bins", "start", "stop", "bin_no")
    )
    margin = when(low == high, 0.5).otherwise(0)
    ranges = ranges.withColumns({"start": low - margin, "stop": high + margin})
    ranges = checkpoint(ranges.withColumn("width", (stop - start) / num_bins))

    def get_edge(index: Column) -> Column:
        return start + index * col("width")

    # Floating-point division can be off by one bin for a value on an edge, so check the estimate against the edges.
    clamped = least(greatest("value", low), high)
    estimated_bin = least(try_divide(clamped - start, "width"), num_bins - 1).cast(
        "int"
    )
    corrected_bin = least(
        num_bins,
        estimated_bin
        + (clamped >= get_edge(estimated_bin)).cast("int")
        + (clamped >= get_edge(estimated_bin + 1)).cast("int"),
    )
    values_with_ranges = values.filter(isnotnull("value")).join(
        broadcast_if_small(ranges, ranges.count()), "metric"
    )
    counts = count_by(
        values_with_ranges.withColumn("bin_no", corrected_bin), [*keys, "bin_no"]
    )

    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), num_bins)))
    return all_bins.join(counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        get_edge(bin_no - 1).alias("bin_low"),
        when(bin_no == num_bins, stop).otherwise(get_edge(bin_no)).alias("bin_high"),
        or_zero("row_count").alias("row_count"),
    )


def box_stats(
    df: DataFrame, metrics: Iterable[str], group_columns: Sequence[str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each group and `metric` with non-null values."""
    metrics = list(metrics)
    keys = [*group_columns, "metric"]
    quartiles = broadcast_if_small(
        exact_quantiles(df, metrics, BOX_QUARTILES, group_columns).drop("value_count")
    )
    values = (
        unpivot_metrics(df, metrics, group_columns)
        .filter(isnotnull("value"))
        .join(quartiles, keys)
    )

    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_distance = (q3 - q1) * IQR_MULTIPLIER
    inlier = when(
        value.between(
            q1 - fence_distance - FENCE_TOLERANCE, q3 + fence_distance + FENCE_TOLERANCE
        ),
        value,
    )
    return values.groupBy(keys).agg(
        count("*").alias("value_count"),
        *(first(quartile).alias(quartile) for quartile in BOX_QUARTILES),
        least(F.min(inlier), first(q1)).alias("whisker_low"),
        greatest(F.max(inlier), first(q3)).alias("whisker_high"),
        count_if(inlier.isNull()).alias("outlier_count"),
    )


def quantile_bins(
    df: DataFrame, metrics: Iterable[str], num_bins: int, keep: Sequence[str]
) -> DataFrame:
    """Assign each value to an equal-frequency bin, returning rows with `metric`, `bin_no`, `bin_low` and `bin_high`.

    Bins include their upper edge; the first also includes its lower edge. Edges are deduplicated, so equal values
    always share a bin. `num_bins` must divide 1000.
    """
    if 1000 % num_bins:
        raise ValueError(
            f"Quantiles are taken in thousandths, which {num_bins} bins do not divide"
        )
    metrics = list(metrics)
    quantile_points = {
        f"edge_{index}": index * 1000 // num_bins for index in range(num_bins + 1)
    }
    edges = exact_quantiles(df, metrics, quantile_points).select(
        "metric", array_distinct(array(*quantile_points)).alias("edges")
    )
    value, bin_no = col("value"), col("bin_no")
    edges_below = (
        is_true(get("edges", index) < value).cast("int")
        for index in range(1, num_bins + 1)
    )
    return (
        unpivot_metrics(df, metrics, keep)
        .filter(value.isNotNull())
        .join(broadcast_if_small(edges, len(metrics)), "metric")
        .withColumn("bin_no", row_sum(edges_below) + 1)
        .withColumn("bin_low", get("edges", bin_no - 1))
        .withColumn("bin_high", coalesce(get("edges", bin_no), "bin_low"))
        .drop("edges")
    )
