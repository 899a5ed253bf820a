"""Queries for the data overview and the analysis by sector and size category."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import distributions, scorecards, sector_study
from ballast.plans import reports
from ballast.plans.master import ensure_master
from ballast.queries import inputs
from ballast.sources.warehouse import Warehouse


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data overview's distribution tables and return summary statistics for the panel."""
    warehouse = Warehouse.temporary(spark)
    return reports.overview_report(
        warehouse, ensure_master(warehouse, inputs.read_filings(spark, data_dir))
    )


def sector_peer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sector and size comparisons and return the highest-risk and lowest-risk sectors."""
    warehouse = Warehouse.temporary(spark)
    return reports.sector_peer_report(
        warehouse, ensure_master(warehouse, inputs.read_filings(spark, data_dir))
    )


def risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing counts and at-risk rates by tax year, by size category and overall."""
    return scorecards.risk_rates(inputs.scored(spark, data_dir))


def sector_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors with enough filings by at-risk rate and compare them with the overall rate."""
    return scorecards.sector_risk_rates(inputs.scored(spark, data_dir))


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail quantiles and medians of the main metrics, for use as thresholds."""
    return distributions.metric_quantiles(
        inputs.stage_scored_master(spark, data_dir, *distributions.MAIN_METRICS)
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tail quantiles and medians of the main metrics in a single pass, with at most 0.1% rank error."""
    return distributions.approx_metric_quantiles(inputs.scored(spark, data_dir))


def money_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and asset histograms on linear and log scales, excluding the top 0.5%."""
    return distributions.money_histograms(
        inputs.stage_scored_master(spark, data_dir, *distributions.MONEY_METRICS)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the key ratios, model features and label inputs, with the tails clipped."""
    return distributions.feature_histograms(
        inputs.stage_scored_master(spark, data_dir, *distributions.CHARTED_METRICS)
    )


def revenue_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact empirical CDF of revenue, for validating the size categories."""
    return distributions.revenue_ecdf(inputs.scored(spark, data_dir))


def group_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for key metrics by sector and by size category."""
    master = inputs.stage_scored_master(
        spark, data_dir, *sector_study.BOX_METRICS, *sector_study.BOXED_METRICS
    )
    return sector_study.group_box_stats(master)


def sector_size_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median months of reserves by sector and size category."""
    return sector_study.sector_size_pivot(
        inputs.stage_scored_master(
            spark, data_dir, "sector", "size_category", "reserve_months"
        )
    )


def gov_grant_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sectors most dependent on government grants, with the spread among their recipients."""
    return sector_study.gov_grant_sectors(
        inputs.stage_scored_master(spark, data_dir, "sector", "gov_grant_share")
    )


def gov_quintile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-risk rate of government grant recipients by quintile of government grant share."""
    return sector_study.gov_quintile_risk(
        inputs.stage_scored_master(
            spark, data_dir, "sector", "gov_grant_share", "at_risk"
        )
    )


def sector_score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the resilience score in the largest sectors, ranked by median."""
    return sector_study.sector_score_boxes(
        inputs.stage_scored_master(spark, data_dir, "sector", "resilience_score")
    )
