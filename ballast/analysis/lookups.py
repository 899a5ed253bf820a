"""Batch lookups of organisations by EIN or name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
)

from ballast.analysis.peers import BENCHMARK_METRICS, BENCHMARK_PARTS, with_benchmarks
from ballast.functions.expressions import (
    ColumnOrName,
    first_label,
    explode_rows,
    or_zero,
)
from ballast.functions.risk import health_label
from ballast.operators.distributions import BOX_COLUMNS, box_stats
from ballast.operators.frames import count_by
from ballast.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    fits_broadcast,
    skew_join_groups,
)
from ballast.operators.selection import top_n_per_group
from ballast.schema import KEY
from ballast.sources.scratch import checkpoint, materialize

LOOKUP_FIELDS = (*KEY, "org_name", "tax_period_end")
SNAPSHOT_COLUMNS = (
    "org_name",
    "city",
    "state",
    "sector",
    "size_category",
    "peer_group",
    "peer_count",
    "resilience_score",
    "health_label",
)
PEER_LIST_COLUMNS = (
    "org_name",
    "state",
    "resilience_score",
    "program_expense_ratio",
    "fundraising_ratio",
    "surplus_margin",
    "reserve_months",
    "debt_ratio",
)
PEER_LIST_LIMIT = 200


def resolve_lookups(
    master: DataFrame, lookups: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Resolve each lookup to one row with its `match_count` and the key and `columns` of the latest matching return.

    Lookups match on EIN if present, otherwise on exact name. Returns are aggregated to one row per search key
    before the join, so repeated lookups of a common name do not cause a many-to-many row explosion.
    """
    join_keys = ["asked_by", "asked_for"]
    requests = lookups.select(
        "lookup_id",
        first_label(
            {field: isnotnull(field) for field in ("ein", "org_name")}, "nothing"
        ).alias("asked_by"),
        coalesce("ein", "org_name", lit("")).alias("asked_for"),
    )
    candidates = master.unpivot(master.columns, ["ein", "org_name"], *join_keys)
    request_counts = checkpoint(count_by(requests, join_keys, "times_asked"))
    if fits_broadcast(request_counts):
        candidates = candidates.join(broadcast(request_counts), join_keys, "left_semi")
    latest_matches = candidates.groupBy(join_keys).agg(
        count("*").alias("matches"),
        min_by(struct(*KEY, *columns), struct(_newest_first())).alias("shown"),
    )
    results_by_key = request_counts.join(
        latest_matches.hint("merge"), join_keys, "left"
    )

    # Repartition for parallelism: lookups arrive in a few small files, but callers expand each into many rows.
    num_partitions = int(lookups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = requests.repartition(num_partitions, "lookup_id")
    resolved = skew_join_groups(
        repartitioned,
        results_by_key,
        join_keys,
        "times_asked",
        col("lookup_id"),
        "left",
    )
    return resolved.select(
        "lookup_id", or_zero("matches").alias("match_count"), "shown.*"
    )


def org_snapshots(grouped: DataFrame, lookups: DataFrame) -> DataFrame:
    """Get the latest snapshot per lookup from scored returns with peer groups. Unmatched lookups get null fields."""
    return resolve_lookups(
        grouped.withColumn("health_label", health_label()), lookups, SNAPSHOT_COLUMNS
    )


def peer_lists(
    grouped: DataFrame, lookups: DataFrame, limit: int = PEER_LIST_LIMIT
) -> DataFrame:
    """List the latest returns in each matched lookup's peer group. Each list is built once and shared across lookups."""
    matched, peers = _get_matched_returns_and_peers(grouped, lookups)
    peers = peers.select("peer_group", "tax_period_end", *KEY, *PEER_LIST_COLUMNS)
    latest_peers = top_n_per_group(peers, ["peer_group"], _newest_first(), limit)
    results = fan_out_join(matched.drop(*KEY), latest_peers, "peer_group", limit)
    return results.select("lookup_id", "list_rank", *KEY, *PEER_LIST_COLUMNS)


def org_peer_sheets(grouped: DataFrame, lookups: DataFrame) -> DataFrame:
    """Benchmark each lookup's matched return on every metric, alongside its peer group's box plot statistics."""
    matched, peers = _get_matched_returns_and_peers(grouped, lookups)
    peers = peers.select(*KEY, "peer_group", *BENCHMARK_METRICS)
    metric_rows = (
        {
            "metric": metric,
            "metric_value": col(metric),
            **{suffix: col(f"{metric}_{suffix}") for suffix in BENCHMARK_PARTS},
        }
        for metric in BENCHMARK_METRICS
    )
    benchmarked = with_benchmarks(peers).join(
        broadcast_if_small(matched, matched.count()), [*KEY, "peer_group"]
    )
    unpivoted = benchmarked.select(
        "lookup_id", *KEY, "peer_group", explode_rows(metric_rows)
    )
    box_plots = broadcast_if_small(box_stats(peers, BENCHMARK_METRICS, ["peer_group"]))
    return unpivoted.join(box_plots, ["peer_group", "metric"], "left").select(
        *unpivoted.columns, *BOX_COLUMNS
    )


def _get_matched_returns_and_peers(
    grouped: DataFrame, lookups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Get the latest return for each matched lookup, and all returns in the same peer groups."""
    matched = resolve_lookups(grouped, lookups, ["peer_group"]).filter(
        isnotnull("peer_group")
    )
    matched = materialize(matched.drop("match_count"))
    return matched, grouped.join(
        broadcast_if_small(matched.select("peer_group").distinct()),
        "peer_group",
        "left_semi",
    )


def _newest_first() -> list[ColumnOrName]:
    """Build ascending sort keys that put the latest tax period first and null periods last."""
    return [
        isnull("tax_period_end"),
        -unix_date("tax_period_end"),
        -col("tax_year"),
        "ein",
    ]
