"""Brand map: a quadrant chart of program expense ratio against months of reserves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
)

from ballast.analysis.views import get_top_matches, apply_view_filters
from ballast.functions.expressions import clip, first_label
from ballast.functions.risk import map_tier
from ballast.operators.joins import broadcast_if_small
from ballast.operators.quantiles import medians_by
from ballast.operators.selection import sample_rows
from ballast.schema import KEY

MAP_INPUTS = (
    *KEY,
    "program_svc_expenses",
    "program_expense_ratio",
    "reserve_months",
    "resilience_score",
)
VIEW_INPUTS = (*MAP_INPUTS, "sector", "size_category", "state")
MAP_FILTERS = ("sector", "size_category", "state", "tier", "tax_year")
MAX_DISPLAY_RESERVE_MONTHS = 36
DANGER_RESERVE_MONTHS = 3

# Zone counts are not meaningful for views with this many returns or fewer.
MIN_INSIGHT_ROWS = 50

SAMPLE_DETAIL_COLUMNS = ("org_name", "total_revenue_cy")
SAMPLE_SIZE = 8_000
TABLE_DETAIL_COLUMNS = (
    "org_name",
    "state",
    "sector",
    "size_category",
    "total_revenue_cy",
    "program_expense_ratio",
    "reserve_months",
    "surplus_margin",
    "grant_dependency",
)
TABLE_ROW_LIMIT = 400

_TIER_COUNTS = {
    "stable_rows": "Stable",
    "watch_rows": "Watch",
    "at_risk_rows": "At Risk",
}


def brand_map_points(scored: DataFrame) -> DataFrame:
    """Assign a quadrant and tier to each return with program spending. Quadrants split at the tax year's medians."""
    return _with_quadrants(_points(scored), ["tax_year"]).select(
        *KEY,
        "program_expense_ratio",
        "capped_reserves",
        "median_efficiency",
        "median_reserves",
        "quadrant",
        "tier",
    )


def brand_map_insights(scored: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the medians, tier counts and warning zone counts for each map view."""
    reserves = col("capped_reserves")
    is_efficient = col("is_efficient")
    zones = {
        "danger_rows": is_efficient & (reserves < DANGER_RESERVE_MONTHS),
        "underused_rows": ~is_efficient & col("is_resourced"),
        "critical_rows": reserves < 0,
    }
    points = _with_quadrants(_view_points(scored, views), ["view_id"])
    counts = points.groupBy("view_id").agg(
        count("*").alias("row_count"),
        *(
            count_if(col("tier") == tier).alias(name)
            for name, tier in _TIER_COUNTS.items()
        ),
        *(
            F.max(median).alias(median)
            for median in ("median_efficiency", "median_reserves")
        ),
        *(
            when(count("*") > MIN_INSIGHT_ROWS, count_if(zone)).alias(name)
            for name, zone in zones.items()
        ),
    )
    all_views = views.filter(col("page") == "map").select("view_id")
    return all_views.join(counts, "view_id", "left").fillna(
        0, ["row_count", *_TIER_COUNTS]
    )


def brand_map_sample(
    scored: DataFrame, views: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Deterministically sample each map view's points for plotting. Quadrants are assigned before sampling."""
    sample = sample_rows(
        _with_quadrants(_view_points(scored, views), ["view_id"]),
        ["view_id"],
        KEY,
        sample_size,
    )
    return sample.select(
        "view_id",
        *KEY,
        "match_count",
        *SAMPLE_DETAIL_COLUMNS,
        "program_expense_ratio",
        "capped_reserves",
        "quadrant",
        "tier",
    )


def brand_map_table(
    scored: DataFrame, views: DataFrame, length: int = TABLE_ROW_LIMIT
) -> DataFrame:
    """List the returns with the fewest months of reserves in each map view."""
    ranked = get_top_matches(
        _view_points(scored, views), [asc_nulls_last("reserve_months"), *KEY], length
    )
    return ranked.select(
        "view_id", "list_rank", "match_count", *KEY, *TABLE_DETAIL_COLUMNS, "tier"
    )


def _points(scored: DataFrame) -> DataFrame:
    return scored.filter(col("program_svc_expenses") > 0).withColumns(
        {
            "capped_reserves": clip(
                col("reserve_months"), high=MAX_DISPLAY_RESERVE_MONTHS
            ),
            "tier": map_tier(),
        }
    )


def _view_points(scored: DataFrame, views: DataFrame) -> DataFrame:
    """Select the points matching each map view's filters. A null tax year defaults to the latest."""
    points = _points(scored)
    latest_year = points.agg(F.max("tax_year")).first()[0]
    views_with_year = views.withColumn(
        "tax_year", coalesce("tax_year", lit(latest_year))
    )
    return apply_view_filters(points, views_with_year, "map", MAP_FILTERS)


def _with_quadrants(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    medians = medians_by(
        points,
        group_cols,
        median_efficiency="program_expense_ratio",
        median_reserves="capped_reserves",
    )
    is_efficient = col("program_expense_ratio") >= col("median_efficiency")
    is_resourced = col("capped_reserves") >= col("median_reserves")
    quadrant = concat(
        first_label({"efficient": is_efficient}, "inefficient"),
        first_label({"_resourced": is_resourced, "_fragile": ~is_resourced}),
    )
    return points.join(broadcast_if_small(medians), list(group_cols)).withColumns(
        {
            "is_efficient": is_efficient,
            "is_resourced": is_resourced,
            "quadrant": quadrant,
        }
    )
