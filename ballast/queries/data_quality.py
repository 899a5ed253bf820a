"""Data quality and coverage queries for the filings."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import panel, quality, validation
from ballast.queries import inputs


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and organisations retained and dropped by each cleaning step."""
    return quality.cleaning_funnel(inputs.read_filings(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each check in the raw filings and the master table. Fail if the master table has any."""
    filings = inputs.read_filings(spark, data_dir)
    return validation.validation_report(filings, panel.build_master(filings))


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tax years in each release and how many of its filings have an NTEE code."""
    return quality.release_coverage(inputs.read_filings(spark, data_dir))


def org_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations by number of tax years filed, to show how much history is available."""
    return quality.org_year_coverage(inputs.read_filings(spark, data_dir))


def approx_org_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organisation counts in the raw filings by release, year and state, and overall."""
    return quality.approx_org_counts(inputs.read_filings(spark, data_dir))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main amount columns before cleaning to detect negative and placeholder values."""
    return quality.amount_profile(inputs.read_filings(spark, data_dir))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features and label inputs by missing-value rate."""
    return quality.missing_rates(inputs.scored(spark, data_dir))


def ratio_outlier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and magnitude of ratio outliers, defined as values outside [-2, 2]."""
    return quality.ratio_outlier_shares(inputs.scored(spark, data_dir))


def prior_year_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each filing's prior-year amounts with the organisation's filing for the previous year."""
    return quality.prior_year_reconciliation(inputs.scored(spark, data_dir))


def mission_sector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often mission keywords and the NTEE code give the same sector, for filings that have a code."""
    return quality.mission_sector_agreement(
        panel.get_usable_returns(inputs.read_filings(spark, data_dir))
    )


def sector_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sector's size and how much of it fell back to mission keywords due to a missing NTEE code."""
    return quality.sector_sources(
        panel.get_usable_returns(inputs.read_filings(spark, data_dir))
    )
