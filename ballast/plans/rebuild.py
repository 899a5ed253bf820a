"""End-to-end batch pipeline that rebuilds every stored table and the model from releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from ballast.analysis import panel
from ballast.model.classifiers import CANDIDATES, MAX_FIT_ROWS
from ballast.model.selection import select_model
from ballast.operators.concurrency import run_concurrently
from ballast.operators.frames import combine_single_rows, union_all
from ballast.plans import analyses, training
from ballast.plans.master import ingest_releases, store_master
from ballast.session import temporary_runtime_settings
from ballast.sources.releases import RELEASE_PATTERN, find_releases
from ballast.sources.warehouse import Warehouse


def rebuild(
    warehouse: Warehouse,
    release_dir: str,
    earlier: DataFrame | None = None,
    pattern: str = RELEASE_PATTERN,
    years: panel.YearRange = panel.PANEL_YEARS,
    candidates: Sequence[str] = CANDIDATES,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Rebuild all outputs from a directory of releases and any `earlier` typed filings, and return `run_summary`.

    Each output is replaced atomically, so an interrupted run can safely be restarted.
    """
    with temporary_runtime_settings(warehouse.spark):
        inputs = [] if earlier is None or earlier.isEmpty() else [earlier]
        if not inputs or find_releases(warehouse.spark, release_dir, pattern):
            inputs.append(ingest_releases(warehouse, release_dir, pattern))
        master = store_master(warehouse, union_all(inputs), years, break_ties=True)
        return analyse(warehouse, master, candidates, max_fit_rows)


def analyse(
    warehouse: Warehouse,
    master: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Publish the benchmarks, model, stress tests and hidden gems from a stored master table; return `run_summary`."""
    scored = panel.with_risk(master)
    selection, results = run_concurrently(
        warehouse.spark,
        lambda: select_model(scored, candidates, max_fit_rows),
        lambda: analyses.analyse_returns(warehouse, scored),
    )
    run_concurrently(
        warehouse.spark,
        lambda: training.publish_selection(warehouse, selection, scored),
        lambda: analyses.publish_gems(warehouse, selection.best.score(scored), results),
    )
    return run_summary(warehouse)


def run_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row of summary metrics computed from the stored outputs."""
    best_model = warehouse.read(training.MODEL_COMPARISON).filter("is_best")
    summary = combine_single_rows(
        warehouse.read(analyses.SCORED_MASTER).agg(
            count("*").alias("master_rows"),
            count_distinct("peer_group").alias("peer_group_count"),
            avg("at_risk").alias("at_risk_rate"),
        ),
        warehouse.read(analyses.STRESS_RESULTS).agg(count("*").alias("stress_rows")),
        warehouse.read(analyses.HIDDEN_GEMS).agg(count("*").alias("gem_count")),
        best_model.select(
            col("model").alias("best_model"), col("auc").alias("best_auc")
        ),
    )
    return summary.select(
        "master_rows",
        "peer_group_count",
        "stress_rows",
        "gem_count",
        "at_risk_rate",
        "best_model",
        "best_auc",
    )
