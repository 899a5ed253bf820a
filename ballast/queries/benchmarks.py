"""Queries for peer groups, peer benchmarks and organisation lookups."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import lookups, panel, peers
from ballast.plans.analyses import publish_benchmarks
from ballast.queries import inputs
from ballast.schema import KEY
from ballast.sources.warehouse import Warehouse


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each filing a peer group by sector, size and state, dropping state if the group is too small."""
    return inputs.stage_with_peer_groups(spark, data_dir, *KEY).select(
        *KEY, "peer_group", "is_fallback", "peer_count"
    )


def peer_groups_larger_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign peer groups with the alternative fallback: small groups drop state or size, whichever gives more peers."""
    grouped = peers.with_peer_groups(
        inputs.stage_scored_master(spark, data_dir, *KEY, *peers.PEER_FIELDS),
        larger_fallback=True,
    )
    return grouped.select(*KEY, "peer_group", "dropped_field", "peer_count")


def peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's z-score, flag and percentile on nine metrics, and publish them with the peer statistics."""
    benchmarks = publish_benchmarks(
        Warehouse.temporary(spark),
        panel.build_master(inputs.read_filings(spark, data_dir)),
    )
    return benchmarks.select(*KEY, "peer_group", *peers.BENCHMARK_COLUMNS)


def peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the nine metrics per peer group."""
    return peers.peer_group_stats(
        inputs.stage_with_peer_groups(spark, data_dir, *peers.BENCHMARK_METRICS)
    )


def peer_group_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sector, size and state combination to its peer group, with box plots and counts of flagged filings."""
    return peers.peer_group_finder(
        inputs.stage_with_peer_groups(spark, data_dir, *peers.BENCHMARK_METRICS)
    )


def approx_peer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the nine metrics per peer group, within 1% rank error."""
    return peers.approx_peer_quartiles(
        inputs.stage_with_peer_groups(spark, data_dir, *peers.BENCHMARK_METRICS)
    )


def peer_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each filing with its peer median on five radar chart axes, where higher is always better."""
    return peers.peer_radar(
        inputs.stage_with_peer_groups(spark, data_dir, *KEY, *peers.RADAR_METRICS)
    )


def metric_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medians of the nine metrics by sector, size and peer group, flagging the highest and lowest."""
    return peers.metric_heatmap(
        inputs.stage_with_peer_groups(spark, data_dir, *peers.BENCHMARK_METRICS)
    )


def org_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each organisation looked up by ID or name."""
    grouped = inputs.stage_with_peer_groups(
        spark, data_dir, *lookups.LOOKUP_FIELDS, "city", "resilience_score"
    )
    return lookups.org_snapshots(grouped, inputs.table(spark, data_dir, "org_lookups"))


def peer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to 200 peers, with their key metrics, for each requested organisation."""
    grouped = inputs.stage_with_peer_groups(
        spark, data_dir, *lookups.LOOKUP_FIELDS, *lookups.PEER_LIST_COLUMNS
    )
    return lookups.peer_lists(grouped, inputs.table(spark, data_dir, "org_lookups"))


def org_peer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested organisation's nine benchmarks with the box plot statistics of its peer group."""
    grouped = inputs.stage_with_peer_groups(
        spark, data_dir, *lookups.LOOKUP_FIELDS, *peers.BENCHMARK_METRICS
    )
    return lookups.org_peer_sheets(
        grouped, inputs.table(spark, data_dir, "org_lookups")
    )
