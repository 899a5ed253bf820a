"""Comparisons across sectors and size classes, which motivate defining peer groups by both."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from ballast.analysis.scorecards import MIN_SECTOR_ROWS
from ballast.functions.expressions import any_of, clip
from ballast.functions.finance import SIZE_CLASSES
from ballast.operators.distributions import BOX_COLUMNS, box_stats, quantile_bins
from ballast.operators.frames import GROUP_COLUMNS, explode_groupings
from ballast.operators.quantiles import MEDIAN, exact_quantiles, collect_quantiles

BOX_METRICS = {
    "sector": (
        "grant_dependency",
        "reserve_months",
        "surplus_margin",
        "program_expense_ratio",
    ),
    "size_category": (
        "grant_dependency",
        "reserve_months",
        "surplus_margin",
        "debt_ratio",
    ),
}
BOXED_METRICS = tuple(
    dict.fromkeys(metric for metrics in BOX_METRICS.values() for metric in metrics)
)

SIZE_COLUMNS = (
    "size_under_500k",
    "size_500k_1m",
    "size_1m_5m",
    "size_5m_10m",
    "size_10m_50m",
    "size_over_50m",
)
MIN_SIZES_PRESENT = 3
GRANT_RELIANT_SECTORS = 10
MIN_SCORE_BOX_ROWS = 1_000


def filter_large_sectors(
    master: DataFrame, min_rows: int = MIN_SECTOR_ROWS
) -> DataFrame:
    """Filter to sectors with at least `min_rows` returns. Collecting the counts is safe with at most 24 sectors."""
    sector_counts = master.groupBy("sector").count().collect()
    return master.filter(
        col("sector").isin(
            [sector for sector, row_count in sector_counts if row_count >= min_rows]
        )
    )


def group_box_stats(master: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Compute box plot statistics of key metrics by sector and by size, winsorised at the 5th and 95th percentiles."""
    returns = filter_large_sectors(master, min_rows)
    quantiles = collect_quantiles(returns, BOXED_METRICS, {"low": 50, "high": 950})
    clipped = returns.withColumns(
        {
            name: clip(col(name), bounds.low, bounds.high)
            for name, bounds in quantiles.items()
        }
    )
    is_group_metric = any_of(
        (col("group_kind") == kind) & col("metric").isin(*metrics)
        for kind, metrics in BOX_METRICS.items()
    )
    return box_stats(
        explode_groupings(clipped, BOX_METRICS), BOXED_METRICS, GROUP_COLUMNS
    ).filter(is_group_metric)


def sector_size_pivot(master: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Pivot median reserve months into one row per sector and one column per size class."""
    medians = exact_quantiles(
        filter_large_sectors(master, min_rows),
        ["reserve_months"],
        MEDIAN,
        ["sector", "size_category"],
    )
    pivoted = (
        medians.groupBy("sector")
        .pivot("size_category", list(SIZE_CLASSES))
        .max("median_value")
    )
    return pivoted.toDF("sector", *SIZE_COLUMNS).dropna(
        thresh=MIN_SIZES_PRESENT, subset=SIZE_COLUMNS
    )


def gov_grant_sectors(master: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Return the top sectors by median government grant share, with box plot statistics for their grant recipients."""
    returns = filter_large_sectors(master, min_rows)
    top_sectors = (
        exact_quantiles(
            returns, ["gov_grant_share"], {"sector_median": 500}, ["sector"]
        )
        .withColumn(
            "sector_rank",
            row_number().over(Window.orderBy(desc("sector_median"), "sector")),
        )
        .filter(col("sector_rank") <= GRANT_RELIANT_SECTORS)
        .select("sector", "sector_rank", "sector_median")
    )
    recipient_stats = box_stats(
        _grant_recipients(returns), ["gov_grant_share"], ["sector"]
    )
    return top_sectors.join(recipient_stats, "sector").drop("metric")


def gov_quintile_risk(scored: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Compute the at-risk rate of government grant recipients by quintile of the grants' share of revenue."""
    binned = quantile_bins(
        _grant_recipients(filter_large_sectors(scored, min_rows)),
        ["gov_grant_share"],
        5,
        keep=["at_risk"],
    )
    return binned.groupBy("bin_no", "bin_low", "bin_high").agg(
        count("*").alias("row_count"), avg("at_risk").alias("at_risk_rate")
    )


def sector_score_boxes(
    scored: DataFrame, min_rows: int = MIN_SCORE_BOX_ROWS
) -> DataFrame:
    """Compute box plot statistics of the resilience score for the largest sectors, ranked by median."""
    score_stats = box_stats(
        filter_large_sectors(scored, min_rows), ["resilience_score"], ["sector"]
    )
    rank = row_number().over(
        Window.orderBy(F.round("median_value", 2).desc(), "sector")
    )
    return score_stats.select("sector", rank.alias("score_rank"), *BOX_COLUMNS)


def _grant_recipients(master: DataFrame) -> DataFrame:
    return master.filter(col("gov_grant_share") > 0)
