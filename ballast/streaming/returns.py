"""Incrementally update the master table and the sector scorecard from a stream of new, amended and late returns."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint, try_divide
from pyspark.sql.streaming import DataStreamWriter

from ballast.analysis import panel
from ballast.functions.expressions import explode_rows, or_zero
from ballast.operators.frames import sum_by
from ballast.plans.master import MASTER, merge_returns
from ballast.plans.winner_table import WinnerTable
from ballast.schema import FILING_FIELDS, KEY, to_ddl
from ballast.sources.warehouse import Warehouse
from ballast.streaming import file_stream

SCORECARD = "live_scorecard"
BYTES_PER_BATCH = 256 * 2**30

_TOTALS = f"{SCORECARD}/totals"
_METRIC_INPUT_COLUMNS = ("sector", "at_risk", "score_tenths")
_SUM_COLUMNS = ("row_count", "at_risk_rows", "scored_rows", "score_tenths")


def watch_returns(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream tax returns from the Parquet files that arrive in a folder or its subfolders."""
    reader = file_stream(spark).schema(to_ddl(FILING_FIELDS))
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    ).parquet(folder)


def upsert_master(
    warehouse: Warehouse, returns: DataFrame, years: panel.YearRange = panel.PANEL_YEARS
) -> DataStreamWriter:
    """Upsert each micro-batch into the master table. Idempotent, since a replayed batch supersedes no stored row."""
    writer = returns.writeStream.foreachBatch(
        lambda batch_df, _: merge_returns(warehouse, batch_df, years)
    )
    return writer.option("checkpointLocation", warehouse.progress(MASTER))


def track_scorecard(
    warehouse: Warehouse, returns: DataFrame, years: panel.YearRange = panel.PANEL_YEARS
) -> DataStreamWriter:
    """Run `update_scorecard` on each micro-batch."""
    writer = returns.writeStream.foreachBatch(
        lambda batch_df, _: update_scorecard(warehouse, batch_df, years)
    )
    return writer.option("checkpointLocation", warehouse.progress(SCORECARD))


def update_scorecard(
    warehouse: Warehouse, returns: DataFrame, years: panel.YearRange = panel.PANEL_YEARS
) -> None:
    """Add newly upserted returns to the totals for their sector and year, and retract the returns they supersede.

    The totals record the last change set applied, so each change is applied exactly once, even if the job fails
    between committing the change set and the totals. Scores are summed as integer tenths to avoid floating-point drift.
    """
    latest_returns = WinnerTable(
        warehouse, f"{SCORECARD}/winners", recalled=_METRIC_INPUT_COLUMNS
    )
    scored_df = panel.with_risk(panel.prepare_latest_returns(returns, years))
    score_tenths = rint(col("resilience_score") * 10).cast("bigint")
    latest_returns.merge(
        scored_df.withColumn("score_tenths", score_tenths).select(
            *KEY, *panel.DEDUP_ORDER_COLUMNS, "usable", *_METRIC_INPUT_COLUMNS
        )
    )

    totals_version = warehouse.latest(_TOTALS)
    pending_changes = latest_returns.change_sets(
        after=totals_version.facts["through"] if totals_version else 0
    )
    if not pending_changes:
        return
    signed_deltas = explode_rows(
        [_build_signed_delta("", 1), _build_signed_delta("previous.", -1)]
    )
    deltas_df = (
        warehouse.read_versions(pending_changes)
        .select("tax_year", signed_deltas)
        .filter("usable")
        .drop("usable")
    )
    if totals_version:
        deltas_df = deltas_df.unionByName(warehouse.read_versions([totals_version]))
    totals_df = sum_by(deltas_df, ["sector", "tax_year"], _SUM_COLUMNS)
    warehouse.publish(
        _TOTALS,
        totals_df.filter(col("row_count") > 0),
        through=pending_changes[0].number,
    )


def live_scorecard(warehouse: Warehouse) -> DataFrame:
    """Return the current risk metrics per sector and tax year."""
    return warehouse.read(_TOTALS).select(
        "sector",
        "tax_year",
        "row_count",
        "at_risk_rows",
        (col("at_risk_rows") / col("row_count")).alias("at_risk_rate"),
        try_divide("score_tenths", col("scored_rows") * 10).alias("mean_score"),
    )


def _build_signed_delta(prefix: str, sign: int) -> dict[str, Any]:
    """Build the delta that adds a change's new row to the totals, or retracts its previous row."""
    score_tenths = col(f"{prefix}score_tenths")
    return {
        "usable": col(f"{prefix}usable"),
        "sector": col(f"{prefix}sector"),
        "row_count": sign,
        "at_risk_rows": col(f"{prefix}at_risk") * sign,
        "scored_rows": score_tenths.isNotNull().cast("int") * sign,
        "score_tenths": or_zero(score_tenths) * sign,
    }
