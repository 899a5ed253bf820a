"""Detect changes between releases in returns, peer group assignments and gem status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from ballast.analysis import gems, peers
from ballast.functions.expressions import any_of, first_label
from ballast.operators.concurrency import run_concurrently
from ballast.schema import KEY
from ballast.sources.scratch import materialize

REPORTED_COLUMNS = ("release_file", "at_risk", "score", "peer_group", "is_gem")
_SIDES = ("before", "after")


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two scored master tables into one row per changed key, with its `change_kind` and before/after values.

    'shifted' means the return itself is unchanged, but changes to other returns altered its peer group or gem
    status. Detecting this requires analysing each master table separately and in full.
    """

    def has_changed(*columns: str) -> Column:
        return any_of(
            ~col(f"before.{name}").eqNullSafe(col(f"after.{name}")) for name in columns
        )

    old, new = run_concurrently(
        before.sparkSession,
        lambda: _select_status_struct(before, "before"),
        lambda: _select_status_struct(after, "after"),
    )
    change_kinds = {
        "added": isnull("before"),
        "removed": isnull("after"),
        "replaced": has_changed("source_file", "release_file"),
        "shifted": has_changed("peer_group", "is_gem"),
    }
    value_cols = (
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in REPORTED_COLUMNS
        for side in _SIDES
    )
    diff = old.join(new, list(KEY), "full").select(
        *KEY, first_label(change_kinds).alias("change_kind"), *value_cols
    )
    return diff.filter(isnotnull("change_kind"))


def _select_status_struct(scored: DataFrame, struct_name: str) -> DataFrame:
    returns = materialize(
        scored.select(
            *gems.IMPACT_INPUTS,
            *peers.PEER_FIELDS,
            "source_file",
            "release_file",
            "at_risk",
        )
    )
    impact = materialize(gems.with_impact(returns))
    status_cols = {"is_gem": gems.is_gem(impact), "score": col("resilience_score")}
    statuses = peers.with_peer_groups(impact).withColumns(status_cols)
    return statuses.select(
        *KEY, struct("source_file", *REPORTED_COLUMNS).alias(struct_name)
    )
