"""Stress test queries that measure the impact of funding shocks on the panel."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import shocks, stress, thresholds
from ballast.plans.analyses import publish_stress_tests
from ballast.queries import inputs
from ballast.sources.warehouse import Warehouse


def stress_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each filing's financials, months to insolvency, status and recovery under five shocks."""
    return publish_stress_tests(
        Warehouse.temporary(spark), inputs.scored(spark, data_dir)
    )


def recovery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the years of growth needed to recover for each filing with a post-shock deficit."""
    return stress.recovery_timeline(shocks.stress_test(inputs.scored(spark, data_dir)))


def recovery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recovery time for each shock with counts per year, the mean and the median."""
    return stress.recovery_distribution(
        shocks.stress_test(inputs.scored(spark, data_dir))
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grant dependency threshold at which most filings become critical under the grant shock."""
    return thresholds.threshold_curve(
        inputs.stage_scored_master(spark, data_dir, *thresholds.THRESHOLD_INPUTS)
    )


def threshold_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of critical filings under the grant shock, by grant dependency and months of reserves."""
    return thresholds.threshold_heatmap(
        inputs.stage_scored_master(spark, data_dir, *thresholds.THRESHOLD_INPUTS)
    )


def dependency_runway_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings by grant dependency and months of runway under the grant shock."""
    return thresholds.dependency_runway_grid(
        inputs.stage_scored_master(spark, data_dir, *thresholds.THRESHOLD_INPUTS)
    )


def custom_shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impact and recovery across all filings for each analyst-defined scenario."""
    return stress.custom_shock_impact(
        inputs.scored(spark, data_dir), inputs.table(spark, data_dir, "shock_settings")
    )


def custom_shock_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution by sector for each analyst-defined scenario."""
    return stress.custom_shock_sectors(
        inputs.scored(spark, data_dir), inputs.table(spark, data_dir, "shock_settings")
    )


def custom_shock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sectors most exposed to each analyst-defined scenario's revenue cut, with their funding mix."""
    return stress.custom_shock_exposure(
        inputs.scored(spark, data_dir), inputs.table(spark, data_dir, "shock_settings")
    )


def custom_shock_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report years to recovery and how many filings never recover for each analyst-defined scenario."""
    return stress.custom_shock_recovery(
        inputs.scored(spark, data_dir), inputs.table(spark, data_dir, "shock_settings")
    )


def shock_impact_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of each shock type at intensities from 0 to 100 percent."""
    return stress.shock_impact_sweep(inputs.scored(spark, data_dir))


def vulnerability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution by sector and peer group for each scenario."""
    return stress.vulnerability_matrix(
        inputs.stage_with_peer_groups(spark, data_dir, *shocks.SHOCK_INPUTS)
    )


def exposed_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sectors most exposed to each scenario's revenue cut, with their funding mix."""
    return stress.exposed_sectors(inputs.scored(spark, data_dir))


def shock_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by stream before and after each shock for the organisations in `org_lookups`."""
    return stress.shock_waterfall(
        inputs.scored(spark, data_dir), inputs.table(spark, data_dir, "org_lookups")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transitions from baseline status to post-shock status for each scenario."""
    return stress.status_transitions(inputs.scored(spark, data_dir))


def recession_net_of_government(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, by sector, how much the combined recession overstates impact by double-counting government grants."""
    return stress.recession_net_of_government(inputs.scored(spark, data_dir))
