"""Queries for impact-per-dollar scores and hidden gems (small, growing, high-impact organisations)."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import gems
from ballast.plans.analyses import publish_gems
from ballast.queries import inputs
from ballast.schema import KEY
from ballast.sources.scratch import materialize
from ballast.sources.warehouse import Warehouse


def impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's impact score from five percentile ranks over the full panel."""
    return gems.with_impact(
        inputs.stage_scored_master(spark, data_dir, *gems.IMPACT_INPUTS)
    ).select(*KEY, *gems.IMPACT_COLUMNS)


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the hidden gems leaderboard, with the donation needed to stabilise each gem."""
    return publish_gems(Warehouse.temporary(spark), inputs.scored(spark, data_dir))


def gem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count, scores and stabilisation cost of the hidden gems."""
    return gems.gem_summary(inputs.load_gems(spark, data_dir))


def donation_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the months of reserves each donation adds and the number of gems a given budget stabilises."""
    return gems.donation_roi(inputs.load_gems(spark, data_dir, "org_name"))


def gem_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each gem's impact score into its five weighted components."""
    return gems.gem_breakdown(inputs.load_gems(spark, data_dir))


def budget_impact_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings and gems per budget and impact score bin, for a fixed-size scatter plot."""
    return gems.budget_impact_grid(
        materialize(
            gems.with_impact(
                inputs.stage_scored_master(spark, data_dir, *gems.IMPACT_INPUTS)
            )
        )
    )
