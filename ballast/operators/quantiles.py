"""Exact and approximate quantiles of several columns at once, for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from ballast.operators.frames import (
    sketch_merge_bucket,
    unpivot_metrics_by_index,
    profile_metrics,
    union_all,
    append_null_row,
)
from ballast.operators.joins import broadcast_if_small
from ballast.operators.slices import (
    repartition_groups,
    slice_by_value,
    split_by_group_size,
)

MEDIAN = {"median_value": 500}

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence. It practically never exceeds 16 / k.
SKETCH_MARGIN = 16


def exact_quantiles(
    df: DataFrame,
    metrics: Iterable[str],
    quantiles: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and `metric`, with `value_count` and a column per quantile, given in thousandths.

    Nulls are ignored, and a metric without values has null quantiles. A quantile lies at position (n - 1) * q of the
    sorted values, interpolated linearly. Positions use integer arithmetic, so rounding never moves a quantile off a
    value that it should equal. Group keys must not be null.

    A group is sorted in full only if it is known to fit in one task; larger groups are sliced first.
    """
    metrics = list(metrics)
    per_milles = lit(list(quantiles.values()))
    split = split_by_group_size(df, by)
    sorted_dfs = []
    if split.small is not None:
        repartitioned = repartition_groups(
            split.small, by, split.small_rows * len(metrics)
        )
        collected = profile_metrics(
            repartitioned,
            metrics,
            by,
            ordered=lambda value: sort_array(collect_list(value)),
        )
        sorted_dfs.append(
            collected.withColumn("total", array_size("ordered").cast("bigint"))
        )
    if split.large is not None:
        sliced = _select_bracketing_values(
            split.large, metrics, per_milles, split.large_key
        )
        sorted_dfs.append(
            sliced.join(split.large_groups, list(split.large_key)) if by else sliced
        )
    result_cols = [
        col("total").alias("value_count"),
        transform(per_milles, _interpolate_quantile).alias("quantiles"),
    ]
    quantiles_df = union_all(
        sorted_df.select(*by, "metric", *result_cols) for sorted_df in sorted_dfs
    )
    return _expand_quantile_columns(quantiles_df, quantiles, by)


def collect_quantiles(
    df: DataFrame, metrics: Iterable[str], quantiles: Mapping[str, int]
) -> dict[str, Row]:
    """Collect exact global quantiles to the driver, one Row per metric, for use as thresholds."""
    return {
        row.metric: row for row in exact_quantiles(df, metrics, quantiles).collect()
    }


def medians_by(df: DataFrame, by: Sequence[str], /, **metrics: str) -> DataFrame:
    """Return one row per group with the exact median of each column, passed as `alias=column`."""
    medians = exact_quantiles(df, metrics.values(), MEDIAN, by)
    return medians.groupBy(*by).agg(
        *(
            F.max(when(medians.metric == metric, medians.median_value)).alias(name)
            for name, metric in metrics.items()
        )
    )


def approximate_quantiles(
    df: DataFrame,
    metrics: Iterable[str],
    quantiles: Mapping[str, int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass with mergeable KLL sketches, within the relative `rank_error`."""
    probabilities = lit([per_mille / 1000 for per_mille in quantiles.values()])
    sketch_size = round(SKETCH_MARGIN / rank_error)
    sketches = profile_metrics(
        (df if by else append_null_row(df)).withColumn("lane", sketch_merge_bucket()),
        metrics,
        [*by, "lane"],
        value_count=count,
        sketch=lambda value: kll_sketch_agg_double(value, sketch_size),
    )
    value_count = F.sum("value_count")
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    estimates = when(
        value_count > 0, kll_sketch_get_quantile_double(merged_sketch, probabilities)
    )
    quantiles_df = sketches.groupBy(*by, "metric").agg(
        value_count.alias("value_count"), estimates.alias("quantiles")
    )
    return _expand_quantile_columns(quantiles_df, quantiles, by)


def _expand_quantile_columns(
    quantiles_df: DataFrame, names: Iterable[str], by: Sequence[str]
) -> DataFrame:
    columns = (get("quantiles", index).alias(name) for index, name in enumerate(names))
    return quantiles_df.select(*by, "metric", "value_count", *columns)


def _locate_quantile(per_mille: Column) -> tuple[Column, Column, Column]:
    """Return the positions that bracket a quantile among `total` values, and the upper one's interpolation weight."""
    scaled_position = (col("total") - 1) * per_mille
    lower = call_function("div", scaled_position, lit(1000))
    remainder = scaled_position % 1000
    return lower, lower + (remainder > 0).cast("int"), remainder / 1000


def _interpolate_quantile(per_mille: Column) -> Column:
    """Interpolate a quantile from `ordered`, an array or map of values indexed by sorted position."""
    *positions, weight = _locate_quantile(per_mille)
    lower, upper = (col("ordered")[position] for position in positions)
    return when(
        col("total") > 0,
        least(greatest(lower * (1 - weight) + upper * weight, lower), upper),
    )


def _select_bracketing_values(
    df: DataFrame, metrics: list[str], per_milles: Column, by: Sequence[str]
) -> DataFrame:
    """Find the values that bracket each quantile, sorting only the slices that contain them."""
    offset = col("before")
    low = col("low")
    high = col("high")
    positions = flatten(
        transform(per_milles, lambda per_mille: array(*_locate_quantile(per_mille)[:2]))
    )
    slice_positions = F.filter(
        array_distinct(positions),
        lambda pos: (pos - offset).between(0, col("size") - 1),
    )

    keys = [*by, "metric_no"]
    sliced = slice_by_value(
        unpivot_metrics_by_index(df, metrics, by),
        keys,
        wanted=array_size(slice_positions) > 0,
    )
    slices_to_sort = broadcast_if_small(
        sliced.slices.filter(low < high).select(sliced.path), sliced.slice_count
    )
    sorted_values = (
        sliced.values.join(slices_to_sort, sliced.path, "left_semi")
        .groupBy(sliced.path)
        .agg(sort_array(collect_list("value")).alias("members"))
    )

    def make_map_entry(position: Column) -> Column:
        return struct(
            position,
            when(low == high, low).otherwise(col("members")[position - offset]),
        )

    return (
        sliced.slices.join(sorted_values.hint("merge"), sliced.path, "left")
        .withColumn("entries", transform(slice_positions, make_map_entry))
        .groupBy(keys)
        .agg(
            F.max("total").alias("total"),
            map_from_entries(flatten(collect_list("entries"))).alias("ordered"),
        )
        .withColumn("metric", get(lit(metrics), "metric_no"))
    )
