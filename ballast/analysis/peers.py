"""Benchmark each return against organisations of the same sector, size and state."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from ballast.functions.expressions import (
    first_label,
    alias_columns,
    explode_rows,
    sample_deviation,
)
from ballast.operators.distributions import BOX_COLUMNS, box_stats
from ballast.operators.frames import (
    GROUP_COLUMNS,
    count_by,
    explode_groupings,
    profile_metrics,
)
from ballast.operators.joins import broadcast_if_small
from ballast.operators.quantiles import (
    MEDIAN,
    approximate_quantiles,
    exact_quantiles,
    medians_by,
)
from ballast.operators.ranks import percentile_ranks
from ballast.schema import KEY

PEER_FIELDS = ("sector", "size_category", "state")
MIN_PEERS = 5
UNKNOWN_STATE = "nan"

BENCHMARK_METRICS = (
    "program_expense_ratio",
    "fundraising_ratio",
    "surplus_margin",
    "reserve_months",
    "debt_ratio",
    "grant_dependency",
    "program_revenue_share",
    "revenue_growth",
    "revenue_per_employee",
)
BENCHMARK_PARTS = ("zscore", "flag", "pctile")
BENCHMARK_COLUMNS = tuple(
    f"{metric}_{suffix}" for metric in BENCHMARK_METRICS for suffix in BENCHMARK_PARTS
)

# Small groups often give a z-score of exactly 1.5; the tolerance stops floating-point error from flipping the flag.
ZSCORE_THRESHOLD = 1.5 + 1e-9
ABOVE_NORM = "Above Peer Norm"
BELOW_NORM = "Below Peer Norm"

HIGHER_IS_BETTER = ("program_expense_ratio", "surplus_margin", "reserve_months")
LOWER_IS_BETTER = ("fundraising_ratio", "debt_ratio")
RADAR_METRICS = (*HIGHER_IS_BETTER, *LOWER_IS_BETTER)
NEAR_ZERO_THRESHOLD = 0.001


def with_peer_groups(master: DataFrame, larger_fallback: bool = False) -> DataFrame:
    """Add `peer_group`, `peer_count`, `is_fallback`, and `dropped_field`, the grouping field omitted by a fallback.

    Returns with too few peers in their state fall back to sector and size. With `larger_fallback`, they use sector
    and state instead if that groups more fallback returns. Groups are assigned on an aggregated counts table and
    joined back, which avoids grouping the full rows.
    """
    group_keys = ["sector", "size_category", "peer_state"]
    without_state = ["sector", "size_category"]
    without_size = ["sector", "peer_state"]
    member_count = col("members")
    dropped_field = col("dropped_field")
    is_fallback = member_count < MIN_PEERS

    drop_conditions = {"none": ~is_fallback}
    if larger_fallback:
        fallback_count = F.sum(when(is_fallback, member_count))
        drop_conditions["size"] = fallback_count.over(
            Window.partitionBy(without_size)
        ) > fallback_count.over(Window.partitionBy(without_state))
    group_name = (
        when(dropped_field == "state", concat_ws("_", *without_state))
        .when(dropped_field == "size", concat_ws("_", *without_size))
        .otherwise(concat_ws("_", *group_keys))
    )

    returns = master.withColumn("peer_state", coalesce("state", lit(UNKNOWN_STATE)))
    group_mapping = (
        count_by(returns, group_keys, "members")
        .withColumns(
            {
                "is_fallback": is_fallback,
                "dropped_field": first_label(drop_conditions, "state"),
            }
        )
        .withColumn("peer_group", group_name)
        .withColumn(
            "peer_count", F.sum(member_count).over(Window.partitionBy("peer_group"))
        )
    )
    return returns.join(broadcast_if_small(group_mapping), group_keys).select(
        *master.columns, "peer_group", "peer_count", "is_fallback", "dropped_field"
    )


def with_benchmarks(grouped: DataFrame) -> DataFrame:
    """Add the z-score, deviation flag and percentile of each benchmark metric within the return's peer group.

    Rows are sorted once per metric, so drop wide columns first and join them back afterwards with `join_results`.
    """
    benchmarked = _with_deviations(
        _with_percentiles(grouped, BENCHMARK_METRICS), grouped
    )
    return benchmarked.select(*grouped.columns, *BENCHMARK_COLUMNS)


def peer_group_finder(grouped: DataFrame) -> DataFrame:
    """Compute peer group box plot statistics and flag counts for each sector, size, state and metric."""

    def count_flags(metric: str) -> Column:
        above, below = (
            count_if(col(f"{metric}_flag") == flag) for flag in (ABOVE_NORM, BELOW_NORM)
        )
        return struct(
            *alias_columns({"metric": metric, "above_rows": above, "below_rows": below})
        )

    group_cols = ["peer_group", "is_fallback", "peer_count"]
    segment_counts = count_by(grouped, [*PEER_FIELDS, *group_cols], "choice_rows")
    flag_agg = array(*map(count_flags, BENCHMARK_METRICS)).alias("flags")
    flag_counts = (
        _with_deviations(grouped, grouped)
        .groupBy("peer_group")
        .agg(flag_agg)
        .select("*", inline("flags"))
    )
    group_stats = flag_counts.join(
        box_stats(grouped, BENCHMARK_METRICS, ["peer_group"]),
        ["peer_group", "metric"],
        "left",
    )
    return segment_counts.join(
        group_stats.fillna(0, ["value_count", "outlier_count"]), "peer_group"
    ).select(
        *PEER_FIELDS,
        "metric",
        "choice_rows",
        *group_cols,
        *BOX_COLUMNS,
        "above_rows",
        "below_rows",
    )


def peer_group_stats(grouped: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per peer group and benchmark metric."""
    quantile_levels = {
        "min_value": 0,
        "p25": 250,
        **MEDIAN,
        "p75": 750,
        "max_value": 1000,
    }
    quantiles = exact_quantiles(
        grouped, BENCHMARK_METRICS, quantile_levels, ["peer_group"]
    )
    moments = profile_metrics(
        grouped,
        BENCHMARK_METRICS,
        ["peer_group"],
        mean_value=avg,
        std_value=sample_deviation,
    )
    return quantiles.join(moments.hint("merge"), ["peer_group", "metric"]).select(
        "peer_group",
        "metric",
        "value_count",
        "mean_value",
        "std_value",
        *quantile_levels,
    )


def approx_peer_quartiles(grouped: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Compute approximate quartiles per peer group and benchmark metric."""
    quantile_levels = {"p25": 250, "p50": 500, "p75": 750}
    return approximate_quantiles(
        grouped, BENCHMARK_METRICS, quantile_levels, rank_error, ["peer_group"]
    )


def peer_radar(grouped: DataFrame) -> DataFrame:
    """Compute five radar chart axes per return, normalised so that the peer median is 1 and higher is better."""
    medians = medians_by(
        grouped,
        ["peer_group"],
        **{f"{metric}_median": metric for metric in RADAR_METRICS},
    )
    ranked = _with_percentiles(
        grouped.select(*KEY, "peer_group", *RADAR_METRICS), RADAR_METRICS
    )
    joined = ranked.join(broadcast_if_small(medians), "peer_group")
    return joined.select(*KEY, explode_rows(map(_radar_axis, RADAR_METRICS)))


def metric_heatmap(grouped: DataFrame) -> DataFrame:
    """Compute benchmark metric medians by sector, size and peer group, flagging each grouping's highest and lowest."""
    groups = explode_groupings(grouped, ["sector", "size_category", "peer_group"])
    medians = exact_quantiles(groups, BENCHMARK_METRICS, MEDIAN, GROUP_COLUMNS).filter(
        col("value_count") > 0
    )
    window = Window.partitionBy("group_kind", "metric")
    return medians.withColumns(
        {
            "is_highest": row_number().over(
                window.orderBy(desc("median_value"), "group_name")
            )
            == 1,
            "is_lowest": row_number().over(window.orderBy("median_value", "group_name"))
            == 1,
        }
    )


def _with_percentiles(grouped: DataFrame, metrics: Iterable[str]) -> DataFrame:
    return percentile_ranks(
        grouped, {f"{metric}_pctile": metric for metric in metrics}, KEY, ["peer_group"]
    )


def _with_deviations(df: DataFrame, grouped: DataFrame) -> DataFrame:
    """Add each benchmark metric's z-score and flag, using peer group means and standard deviations from `grouped`."""
    group_stats = grouped.groupBy("peer_group").agg(
        *(avg(metric).alias(f"{metric}_mean") for metric in BENCHMARK_METRICS),
        *(
            sample_deviation(col(metric)).alias(f"{metric}_deviation")
            for metric in BENCHMARK_METRICS
        ),
    )
    zscores = {
        f"{metric}_zscore": try_divide(
            col(metric) - col(f"{metric}_mean"), f"{metric}_deviation"
        )
        for metric in BENCHMARK_METRICS
    }
    flags = {
        f"{metric}_flag": _deviation_flag(col(f"{metric}_zscore"))
        for metric in BENCHMARK_METRICS
    }
    return (
        df.join(broadcast_if_small(group_stats), "peer_group")
        .withColumns(zscores)
        .withColumns(flags)
    )


def _deviation_flag(zscore: Column) -> Column:
    return first_label(
        {ABOVE_NORM: zscore > ZSCORE_THRESHOLD, BELOW_NORM: zscore < -ZSCORE_THRESHOLD},
        "Within Norm",
    )


def _radar_axis(metric: str) -> dict[str, Any]:
    value = col(metric)
    median = col(f"{metric}_median")
    scale = F.abs(median)
    if metric in HIGHER_IS_BETTER:
        scaled_value = value / greatest(scale, lit(NEAR_ZERO_THRESHOLD))
        is_better = value >= median
    else:
        scaled_value = (
            when(value.isNull(), 0.0)
            .when(
                scale < NEAR_ZERO_THRESHOLD,
                (F.abs(value) < NEAR_ZERO_THRESHOLD).cast("double"),
            )
            .otherwise(greatest(lit(0.0), 2 - value / scale))
        )
        is_better = value <= median
    return {
        "metric": metric,
        "metric_value": value,
        "peer_median": median,
        "spoke": scaled_value,
        "is_better": is_better,
        "top_share": 1 - col(f"{metric}_pctile"),
    }
