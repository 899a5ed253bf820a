"""Panel-wide summaries of funding shocks: exposure, severity and recovery time."""

from collections.abc import Callable
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    nullifzero,
    percentile,
    row_number,
    when,
)

from ballast.analysis import shocks
from ballast.analysis.lookups import resolve_lookups
from ballast.analysis.shocks import (
    SCENARIOS,
    SHOCK_INPUTS,
    STATUSES,
    STREAM_SHARES,
    Scenarios,
)
from ballast.functions.expressions import (
    explode_constant_rows,
    explode_rows,
    or_zero,
    row_mean,
)
from ballast.operators.frames import (
    GROUP_COLUMNS,
    count_by,
    explode_groupings,
    sum_by,
    union_all,
)
from ballast.schema import KEY

REVENUE_STREAMS = (*STREAM_SHARES, "other_revenue_cy")

SWEEP_KINDS = {
    "grant": (shocks.GRANTS,),
    "program": (shocks.PROGRAMS,),
    "investment": (shocks.INVESTMENTS,),
    "government": (shocks.GOVERNMENT,),
    "combined": tuple(STREAM_SHARES),
}
SWEEP_DROPS = range(0, 101, 5)
SCENARIOS_PER_SCAN = 256
EXPOSED_SECTORS = 3

_COUNT_COLUMNS = ("row_count", *(f"{name}_rows" for name in STATUSES))
_TOTAL_COLUMNS = (*_COUNT_COLUMNS, "lost", "exposed")


def recovery_timeline(results: DataFrame) -> DataFrame:
    """Return the deficit and recovery years for the `shocks.stress_test` rows that run a deficit."""
    net = col("shocked_net")
    return results.filter(net < 0).select(
        *KEY, "scenario", (-net).alias("deficit"), "recovery_years"
    )


def recovery_distribution(results: DataFrame) -> DataFrame:
    """Count `shocks.stress_test` recoveries per scenario and year, with the mean and median recovery time."""
    return _years_to_recover(results).drop("deficit_rows", "unrecovered_rows")


def scenario_recovery(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Compute `recovery_distribution` for any scenarios, including counts of deficit and unrecovered returns."""
    return _years_to_recover(
        shocks.with_recovery(
            shocks.apply_scenarios(master.select(*SHOCK_INPUTS), scenarios)
        )
    )


def shock_impact_sweep(master: DataFrame) -> DataFrame:
    """Compute impact metrics for every shock kind and drop percentage, in a single scan."""
    grid = list(
        enumerate((kind, drop_pct) for kind in SWEEP_KINDS for drop_pct in SWEEP_DROPS)
    )
    scenarios = {
        idx: dict.fromkeys(SWEEP_KINDS[kind], shocks.drop_pct_to_multiplier(drop_pct))
        for idx, (kind, drop_pct) in grid
    }
    totals = (
        shocks.apply_scenarios(master.select(*SHOCK_INPUTS), scenarios)
        .groupBy("scenario")
        .agg(*_impact_aggregates())
    )
    labels = explode_constant_rows(
        [
            {"scenario": idx, "shock_kind": kind, "drop_pct": drop_pct}
            for idx, (kind, drop_pct) in grid
        ],
        "scenario: bigint, shock_kind: string, drop_pct: int",
    )
    return _fill_missing_scenarios(labels, totals).select(
        "shock_kind", "drop_pct", *_impact_metrics()
    )


def scenario_impact(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Compute impact metrics and recovery times per scenario, in a single scan.

    Rows are pre-aggregated by recovery year. There are at most 21 distinct values, so the median needs no full sort.
    """
    outcomes = shocks.with_recovery(
        shocks.apply_scenarios(master.select(*SHOCK_INPUTS), scenarios)
    )
    years = nullifzero("recovery_years")
    row_count = col("row_count")
    per_year = outcomes.groupBy("scenario", "recovery_years").agg(*_impact_aggregates())
    totals = per_year.groupBy("scenario").agg(
        *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS),
        (F.sum(years * row_count) / F.sum(when(years.isNotNull(), row_count))).alias(
            "mean_recovery_years"
        ),
        percentile(years, 0.5, row_count).alias("median_recovery_years"),
    )
    return _fill_missing_scenarios(shocks.explode_scenarios(scenarios), totals).select(
        "scenario", *_impact_metrics(), "mean_recovery_years", "median_recovery_years"
    )


def sector_impact(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Compute the status distribution of each sector, per scenario."""
    shocked = shocks.apply_scenarios(master.select("sector", *SHOCK_INPUTS), scenarios)
    counts = shocked.groupBy("scenario", "sector").agg(*_status_counts())
    return counts.select("scenario", "sector", "row_count", *_status_shares())


def custom_shock_impact(master: DataFrame, settings: DataFrame) -> DataFrame:
    """Run `scenario_impact` on user-defined scenarios, given as rows of scenario_id, revenue_stream and drop_pct."""
    return _run_custom_scenarios(scenario_impact, master, settings)


def custom_shock_sectors(master: DataFrame, settings: DataFrame) -> DataFrame:
    """Run `sector_impact` on user-defined scenarios."""
    return _run_custom_scenarios(sector_impact, master, settings)


def custom_shock_exposure(master: DataFrame, settings: DataFrame) -> DataFrame:
    """Run `exposed_sectors` on user-defined scenarios. A stream with an explicit 0% drop counts as shocked."""
    return _run_custom_scenarios(exposed_sectors, master, settings)


def custom_shock_recovery(master: DataFrame, settings: DataFrame) -> DataFrame:
    """Run `scenario_recovery` on user-defined scenarios."""
    return _run_custom_scenarios(scenario_recovery, master, settings)


def vulnerability_matrix(
    peer_grouped: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Compute the status distribution of each sector and each peer group, per scenario."""
    shocked = shocks.apply_scenarios(
        peer_grouped.select("sector", "peer_group", *SHOCK_INPUTS), scenarios
    )
    base_counts = shocked.groupBy("scenario", "sector", "peer_group").agg(
        *_status_counts()
    )
    counts = sum_by(
        explode_groupings(base_counts, ["sector", "peer_group"]),
        ["scenario", *GROUP_COLUMNS],
        _COUNT_COLUMNS,
    )
    return counts.select("scenario", *GROUP_COLUMNS, "row_count", *_status_shares())


def status_transitions(
    master: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Count transitions from baseline status to post-shock status, per scenario."""
    baseline = shocks.apply_shock(
        master.select(*SHOCK_INPUTS), {}, severity_before="severity"
    )
    transitions = count_by(
        shocks.apply_scenarios(baseline, scenarios),
        ["scenario", "severity_before", "severity"],
    )
    origin_window = Window.partitionBy("scenario", "severity_before")
    return transitions.select(
        "scenario",
        shocks.severity_to_status("severity_before").alias("status_before"),
        shocks.severity_to_status("severity").alias("status_after"),
        "row_count",
        (col("row_count") / F.sum("row_count").over(origin_window)).alias(
            "origin_share"
        ),
    )


def recession_net_of_government(master: DataFrame) -> DataFrame:
    """Compare the combined recession per sector with a variant that does not double-count government grant losses."""
    gross_multipliers = SCENARIOS[shocks.RECESSION]
    netted_multipliers = {
        stream: factor
        for stream, factor in gross_multipliers.items()
        if stream != shocks.GOVERNMENT
    }
    returns = master.select("sector", *SHOCK_INPUTS)
    returns = shocks.apply_shock(
        returns, gross_multipliers, gross_loss="loss", gross_severity="severity"
    )
    returns = shocks.apply_shock(
        returns, netted_multipliers, netted_loss="loss", netted_severity="severity"
    )
    gross_severity = col("gross_severity")
    netted_severity = col("netted_severity")
    return returns.groupBy("sector").agg(
        count("*").alias("row_count"),
        F.sum("gross_loss").alias("gross_loss"),
        F.sum("netted_loss").alias("netted_loss"),
        count_if(gross_severity >= shocks.AT_RISK).alias("gross_danger_rows"),
        count_if(netted_severity >= shocks.AT_RISK).alias("netted_danger_rows"),
        count_if(gross_severity != netted_severity).alias("changed_rows"),
    )


def exposed_sectors(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Return the sectors most dependent on each scenario's shocked streams, with their revenue mix.

    Scenarios that shock the same streams share one aggregate, so there are at most 15 dependency aggregates.
    """
    scenario_streams = {
        name: tuple(sorted(multipliers))
        for name, multipliers in scenarios.items()
        if multipliers
    }
    stream_sets = list(dict.fromkeys(scenario_streams.values()))
    dependencies = (
        avg(row_mean([STREAM_SHARES[stream] for stream in streams]))
        for streams in stream_sets
    )
    sectors = master.groupBy("sector").agg(
        array(*dependencies).cast("array<double>").alias("dependencies"),
        *(
            (F.sum(or_zero(stream)) / F.sum("total_revenue_cy")).alias(stream)
            for stream in REVENUE_STREAMS
        ),
    )
    scenario_rows = explode_constant_rows(
        [
            {
                "scenario": name,
                "mix_no": stream_sets.index(streams),
                "cut_streams": streams,
            }
            for name, streams in scenario_streams.items()
        ],
        f"scenario: {shocks.get_scenario_key_type(scenarios)}, mix_no: int, cut_streams: array<string>",
    )
    rank_window = Window.partitionBy("scenario").orderBy(
        desc("mean_dependency"), "sector"
    )
    exposure_columns = ["exposure_rank", "mean_dependency"]
    return (
        sectors.select("*", scenario_rows)
        .withColumn("mean_dependency", get("dependencies", "mix_no"))
        .filter(isnotnull("mean_dependency"))
        .withColumn("exposure_rank", row_number().over(rank_window))
        .filter(col("exposure_rank") <= EXPOSED_SECTORS)
        .unpivot(
            ["scenario", "sector", *exposure_columns, "cut_streams"],
            REVENUE_STREAMS,
            "revenue_stream",
            "stream_share",
        )
        .withColumn("is_shocked", array_contains("cut_streams", col("revenue_stream")))
        .select(
            "scenario",
            "sector",
            "revenue_stream",
            *exposure_columns,
            "stream_share",
            "is_shocked",
        )
    )


def shock_waterfall(
    master: DataFrame, lookups: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Return each revenue stream and total revenue before and after each scenario, for every matched lookup."""
    matched = resolve_lookups(
        master, lookups, [*SHOCK_INPUTS, "other_revenue_cy"]
    ).filter(col("match_count") > 0)
    shocked_amounts = {
        **{stream: col(f"{stream}_after") for stream in STREAM_SHARES},
        "other_revenue_cy": or_zero("other_revenue_cy"),
        "total_revenue_cy": col("shocked_revenue"),
    }
    line_items = (
        {"line_item": item, "amount_before": or_zero(item), "amount_after": amount}
        for item, amount in shocked_amounts.items()
    )
    loss = col("amount_before") - col("amount_after")
    return (
        shocks.apply_scenarios(matched, scenarios)
        .select("*", explode_rows(line_items))
        .select(
            "lookup_id",
            "scenario",
            "line_item",
            *KEY,
            "amount_before",
            "amount_after",
            loss.alias("amount_lost"),
        )
    )


def _run_custom_scenarios(
    analysis_fn: Callable[[DataFrame, Scenarios], DataFrame],
    master: DataFrame,
    settings: DataFrame,
) -> DataFrame:
    """Run an analysis on stored scenarios, in batches to limit query plan size. Invalid settings are ignored."""
    valid_drop_pct = when(col("drop_pct").between(0, 100), col("drop_pct"))
    drop_pcts = (
        settings.groupBy("scenario_id")
        .pivot("revenue_stream", list(STREAM_SHARES))
        .agg(F.max(valid_drop_pct))
    )
    scenario_iter = (
        (
            row.scenario_id,
            {
                name: shocks.drop_pct_to_multiplier(row[name])
                for name in STREAM_SHARES
                if row[name] is not None
            },
        )
        for row in drop_pcts.toLocalIterator()
    )
    results = []
    while batch := dict(islice(scenario_iter, SCENARIOS_PER_SCAN)):
        results.append(analysis_fn(master, batch))
    return union_all(results or [analysis_fn(master, {})]).withColumnRenamed(
        "scenario", "scenario_id"
    )


def _years_to_recover(outcomes: DataFrame) -> DataFrame:
    # Filtering on the count prevents predicate pushdown below the aggregation, so recovery is computed only once.
    years = col("recovery_years")
    row_count = col("row_count")
    deficit_count = count_if(col("shocked_net") < 0)
    counts = (
        outcomes.groupBy("scenario", years)
        .agg(deficit_count.alias("row_count"))
        .filter(row_count > 0)
    )
    window = Window.partitionBy("scenario")
    deficit_rows = F.sum(row_count).over(window)
    recovered_rows = F.sum(when(years.isNotNull(), row_count)).over(window)
    stats = counts.withColumns(
        {
            "deficit_rows": deficit_rows,
            "unrecovered_rows": deficit_rows - recovered_rows,
            "mean_years": F.sum(years * row_count).over(window) / recovered_rows,
            "median_years": percentile(years, 0.5, row_count).over(window),
        }
    )
    return stats.filter(years.isNotNull())


def _fill_missing_scenarios(labels: Column, totals: DataFrame) -> DataFrame:
    """Ensure every scenario has a row, even when the panel is empty."""
    return (
        totals.sparkSession.range(1, numPartitions=1)
        .select(labels)
        .join(totals, "scenario", "left")
    )


def _status_counts() -> list[Column]:
    counts = (
        count_if(col("severity") == severity).alias(f"{name}_rows")
        for severity, name in enumerate(STATUSES)
    )
    return [count("*").alias("row_count"), *counts]


def _status_shares() -> list[Column]:
    return [
        (col(f"{name}_rows") / col("row_count")).alias(f"{name}_share")
        for name in STATUSES
    ]


def _impact_aggregates() -> list[Column]:
    revenue = col("total_revenue_cy")
    loss_fraction = (revenue - col("shocked_revenue")) / revenue
    return [
        *_status_counts(),
        F.sum(loss_fraction).alias("lost"),
        count_if(loss_fraction > 0).alias("exposed"),
    ]


def _impact_metrics() -> list[Column]:
    row_count = col("row_count")
    return [
        *(or_zero(column).alias(column) for column in _COUNT_COLUMNS),
        ((col("at_risk_rows") + col("critical_rows")) / row_count).alias(
            "danger_share"
        ),
        (col("lost") / row_count).alias("mean_revenue_lost"),
        (col("exposed") / row_count).alias("exposed_share"),
    ]
