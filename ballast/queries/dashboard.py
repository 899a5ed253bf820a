"""Queries for the dashboard's page tables."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import brand_map, scorecards, views
from ballast.plans import reports
from ballast.plans.analyses import publish_gems
from ballast.queries import inputs
from ballast.schema import KEY
from ballast.sources.warehouse import Warehouse


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored master and gems, publish the twelve page tables from them, and return their row counts."""
    warehouse = Warehouse.temporary(spark)
    publish_gems(warehouse, inputs.scored(spark, data_dir))
    request_tables = (
        inputs.table(spark, data_dir, name) for name in reports.DASHBOARD_REQUESTS
    )
    return reports.refresh_dashboard(warehouse, *request_tables)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the financial health KPIs for the whole panel."""
    return scorecards.executive_kpis(
        inputs.stage_scored_master(
            spark, data_dir, "state", *scorecards.SCORECARD_INPUTS
        )
    )


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states by filing count, mean resilience and at-risk rate."""
    return scorecards.state_scorecard(inputs.scored(spark, data_dir))


def sector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sectors by resilience, at-risk rate and reserves, flagging the strongest and weakest."""
    return scorecards.sector_scorecard(
        inputs.stage_scored_master(
            spark, data_dir, "sector", *scorecards.SCORECARD_INPUTS
        )
    )


def resilience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of resilience scores, split by health tier."""
    return scorecards.resilience_histogram(inputs.scored(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per health tier under each tier rule that the dashboard uses."""
    return scorecards.tier_counts(inputs.scored(spark, data_dir))


def explorer_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 filings with the lowest resilience in each saved explorer view."""
    scored = inputs.stage_scored_master(spark, data_dir, *views.WATCHLIST_COLUMNS)
    return views.explorer_watchlist(
        scored, inputs.table(spark, data_dir, "saved_views")
    )


def explorer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 filings for the scatter plot of each saved explorer view."""
    scored = inputs.stage_scored_master(
        spark, data_dir, *KEY, *views.EXPLORER_FILTERS, *views.SAMPLE_COLUMNS
    )
    return views.explorer_sample(scored, inputs.table(spark, data_dir, "saved_views"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, sorted filter options for name, sector, size, state and year."""
    return views.filter_options(inputs.scored(spark, data_dir))


def gem_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 gems matching the state, sector and donation range of each saved gem view."""
    gems = inputs.load_gems(spark, data_dir, "org_name", *views.GEM_FILTERS)
    return views.gem_finder(gems, inputs.table(spark, data_dir, "saved_views"))


def gems_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all gems in each saved gem view within every size range that a funder can select."""
    gems = inputs.load_gems(
        spark, data_dir, "org_name", "size_category", *views.GEM_FILTERS
    )
    return views.gems_by_size(gems, inputs.table(spark, data_dir, "saved_views"))


def brand_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each filing a quadrant by mission efficiency and financial runway, relative to its year."""
    return brand_map.brand_map_points(
        inputs.stage_scored_master(spark, data_dir, *brand_map.MAP_INPUTS)
    )


def brand_map_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved map view: medians, tiers, and the danger, underused and critical zones."""
    scored = inputs.stage_scored_master(spark, data_dir, *brand_map.VIEW_INPUTS)
    return brand_map.brand_map_insights(
        scored, inputs.table(spark, data_dir, "saved_views")
    )


def brand_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 8,000 points to plot for each saved map view, with their quadrants."""
    scored = inputs.stage_scored_master(
        spark, data_dir, *brand_map.VIEW_INPUTS, *brand_map.SAMPLE_DETAIL_COLUMNS
    )
    return brand_map.brand_map_sample(
        scored, inputs.table(spark, data_dir, "saved_views")
    )


def brand_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 400 filings with the fewest months of reserves in each saved map view."""
    scored = inputs.stage_scored_master(
        spark, data_dir, *brand_map.VIEW_INPUTS, *brand_map.TABLE_DETAIL_COLUMNS
    )
    return brand_map.brand_map_table(
        scored, inputs.table(spark, data_dir, "saved_views")
    )
