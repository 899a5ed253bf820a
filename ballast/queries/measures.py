"""Queries for the transformation steps from raw filings to the master table, and for per-filing metrics."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import panel
from ballast.functions import finance, risk
from ballast.functions.expressions import alias_columns
from ballast.queries import inputs
from ballast.schema import FILING_FIELDS, KEY


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest filing per organisation and tax year, with the raw row count for each key."""
    return panel.latest_with_counts(inputs.read_filings(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filings in the panel years that have revenue and expenses, with placeholder values cleaned."""
    return panel.get_usable_returns(inputs.read_filings(spark, data_dir)).select(
        *FILING_FIELDS
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's revenue mix, spending and balance-sheet ratios, with outliers clipped."""
    return inputs.scored(spark, data_dir).select(*KEY, *finance.financial_ratios())


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth rates based on each filing's current-year and prior-year amounts."""
    return inputs.scored(spark, data_dir).select(*KEY, *finance.growth_rates())


def org_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisation age, size category, revenue per employee and log-scaled amounts for each filing."""
    return inputs.scored(spark, data_dir).select(*KEY, *finance.org_traits())


def code_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's NTEE major group and the sector it maps to."""
    return panel.get_usable_returns(inputs.read_filings(spark, data_dir)).select(
        *KEY, "ntee_group", "code_sector"
    )


def sector_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's sector and whether it was derived from the NTEE code or the mission statement."""
    sector_source = panel.sector_source().alias("sector_source")
    return panel.get_usable_returns(inputs.read_filings(spark, data_dir)).select(
        *KEY, "mission_sector", "sector", sector_source
    )


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's at-risk label and its four distress flags."""
    return inputs.scored(spark, data_dir).select(
        *KEY, *alias_columns(risk.distress_flags()), "at_risk"
    )


def resilience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's resilience score (0 to 100), its five components and a health label."""
    return inputs.scored(spark, data_dir).select(
        *KEY,
        *alias_columns(risk.score_points()),
        "resilience_score",
        risk.health_label().alias("health_label")
    )


def revenue_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each filing's revenue into five mutually exclusive streams, reconciled with the reported total."""
    return panel.revenue_streams(inputs.scored(spark, data_dir))
