"""Distributions of the main metrics across the whole panel."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, when

from ballast.analysis.peers import BENCHMARK_METRICS
from ballast.analysis.quality import KEY_RATIOS
from ballast.functions.expressions import clip, alias_columns, number, explode_rows
from ballast.functions.risk import LABEL_THRESHOLDS
from ballast.operators.distributions import histograms
from ballast.operators.frames import count_by, profile_metrics, unpivot_metrics
from ballast.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    collect_quantiles,
)
from ballast.operators.ranks import running_total

MONEY_METRICS = ("total_revenue_cy", "total_assets_eoy")
MAIN_METRICS = (*MONEY_METRICS, *BENCHMARK_METRICS)
QUANTILES_PER_MILLE = {
    f"at_{per_mille}": per_mille for per_mille in (10, 50, 500, 800, 950, 990, 995)
}

MONEY_BINS = 80
MONEY_CAP_PER_MILLE = 995
ECDF_REVENUE_CAP = 50_000_000


class HistogramSpec(NamedTuple):
    """Settings for a set of histograms. If `pulled_in`, values are winsorized at the 1st and 99th percentiles."""

    metrics: tuple[str, ...]
    bins: int
    pulled_in: bool


SHAPE_METRICS = (
    "grant_dependency",
    "reserve_months",
    "program_expense_ratio",
    "surplus_margin",
    "debt_ratio",
    "org_age",
)
CHARTS = {
    "ratio": HistogramSpec(KEY_RATIOS, bins=80, pulled_in=False),
    "shape": HistogramSpec(SHAPE_METRICS, bins=70, pulled_in=True),
    "label": HistogramSpec(tuple(LABEL_THRESHOLDS), bins=80, pulled_in=True),
}
CHARTED_METRICS = tuple(
    dict.fromkeys(metric for spec in CHARTS.values() for metric in spec.metrics)
)


def metric_quantiles(master: DataFrame) -> DataFrame:
    """Compute exact medians and tail quantiles of the main metrics."""
    return _unpivot_quantiles(
        exact_quantiles(master, MAIN_METRICS, QUANTILES_PER_MILLE), "quantile_value"
    )


def approx_metric_quantiles(master: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate medians and tail quantiles of the main metrics in a single pass."""
    return _unpivot_quantiles(
        approximate_quantiles(master, MAIN_METRICS, QUANTILES_PER_MILLE, rank_error),
        "estimate",
    )


def money_histograms(master: DataFrame) -> DataFrame:
    """Build linear and log histograms of revenue and assets, excluding the top 0.5% that would dominate the range."""
    cutoffs = collect_quantiles(master, MONEY_METRICS, {"top": MONEY_CAP_PER_MILLE})
    revenue_cutoff, assets_cutoff = (
        number(cutoffs[metric].top) for metric in MONEY_METRICS
    )
    revenue, assets = map(col, MONEY_METRICS)
    trimmed = {
        "revenue": when(revenue < revenue_cutoff, revenue),
        "assets": when(assets.between(0, assets_cutoff), assets),
    }
    series = master.select(
        alias_columns(
            {
                **trimmed,
                **{f"log_{name}": log1p(amount) for name, amount in trimmed.items()},
            }
        )
    )

    ranges = (
        profile_metrics(series, series.columns, low=F.min, high=F.max)
        .dropna()
        .withColumn("bins", lit(MONEY_BINS))
    )
    return histograms(
        unpivot_metrics(series, series.columns), ranges
    ).withColumnRenamed("metric", "series")


def feature_histograms(master: DataFrame) -> DataFrame:
    """Build histograms of the key ratios, model features and label inputs."""
    bounds = exact_quantiles(
        master, CHARTED_METRICS, {"lowest": 0, "p01": 10, "p99": 990, "highest": 1000}
    )
    chart_rows = (
        {
            "chart": name,
            "low": col("p01" if spec.pulled_in else "lowest"),
            "high": col("p99" if spec.pulled_in else "highest"),
            "bins": spec.bins,
            "is_shown": col("metric").isin(*spec.metrics),
        }
        for name, spec in CHARTS.items()
    )
    ranges = (
        bounds.select("metric", explode_rows(chart_rows)).filter("is_shown").dropna()
    )
    return histograms(
        unpivot_metrics(master, CHARTED_METRICS),
        ranges.select("chart", "metric", "low", "high", "bins"),
    )


def revenue_ecdf(master: DataFrame) -> DataFrame:
    """Compute the exact empirical CDF of capped revenue, with one row per distinct amount."""
    capped = master.withColumn(
        "revenue", clip(col("total_revenue_cy"), high=ECDF_REVENUE_CAP)
    )
    totals = running_total(
        count_by(capped, ["revenue"]), ["revenue"], "row_count", "cumulative_rows"
    )
    share = col("cumulative_rows") / col("group_total")
    return totals.select(
        "revenue", "row_count", "cumulative_rows", share.alias("cumulative_share")
    )


def _unpivot_quantiles(quantiles: DataFrame, value_name: str) -> DataFrame:
    quantile_rows = (
        {
            "per_mille": per_mille,
            "value_count": quantiles.value_count,
            value_name: quantiles[column],
        }
        for column, per_mille in QUANTILES_PER_MILLE.items()
    )
    return quantiles.select("metric", explode_rows(quantile_rows))
