"""Result sets for the dashboard's saved filter views. All views of a page are evaluated together."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    nanvl,
    when,
)

from ballast.analysis.gems import LARGE_DONATION_PER_MILLE, best_first
from ballast.functions.expressions import ColumnOrName, explode_constant_rows, number
from ballast.functions.finance import SIZE_CLASSES
from ballast.functions.risk import health_label
from ballast.operators.frames import count_by
from ballast.operators.joins import match_filters
from ballast.operators.quantiles import collect_quantiles
from ballast.operators.ranks import number_rows
from ballast.operators.selection import top_n_per_group, sample_rows
from ballast.schema import KEY

EXPLORER_FILTERS = ("sector", "size_category", "state")
WATCHLIST_COLUMNS = (
    *KEY,
    "org_name",
    "state",
    "sector",
    "size_category",
    "resilience_score",
    "at_risk",
)
WATCHLIST_LIMIT = 500
SAMPLE_COLUMNS = ("org_name", "state", "total_revenue_cy", "resilience_score")
SAMPLE_SIZE = 5_000

GEM_FILTERS = ("state", "sector")
FINDER_COLUMNS = (
    *KEY,
    "org_name",
    "state",
    "sector",
    "total_revenue_cy",
    "impact_score",
    "resilience_score",
    "donation_to_stabilize",
)
SIZE_LIST_COLUMNS = (
    *KEY,
    "org_name",
    "state",
    "sector",
    "size_category",
    "total_revenue_cy",
    "impact_score",
    "donation_to_stabilize",
)
FINDER_LIMIT = 300
FEATURED_GEMS = 6

OPTION_FIELDS = ("org_name", "sector", "size_category", "state", "tax_year")


def apply_view_filters(
    df: DataFrame,
    views: DataFrame,
    page: str,
    filters: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    """Join each of a page's views to the rows matching its filters, adding its `view_id` and `extra_columns`."""
    return match_filters(
        df,
        views.filter(col("page") == page).select("view_id", *filters, *extra_columns),
        filters,
    )


def get_top_matches(
    matches: DataFrame, order_by: Sequence[ColumnOrName], length: int
) -> DataFrame:
    """Return the top `length` rows per view from `apply_view_filters`, with `list_rank` and the total `match_count`."""
    counts = count_by(matches, ["view_id"], "match_count")
    return top_n_per_group(matches, ["view_id"], order_by, length).join(
        counts.hint("merge"), "view_id"
    )


def explorer_watchlist(
    scored: DataFrame, views: DataFrame, length: int = WATCHLIST_LIMIT
) -> DataFrame:
    """Select the returns with the lowest resilience scores in each explorer view."""
    matches = apply_view_filters(
        scored.select(*WATCHLIST_COLUMNS), views, "explorer", EXPLORER_FILTERS
    )
    lowest_scoring = get_top_matches(
        matches, [asc_nulls_last("resilience_score"), *KEY], length
    )
    return lowest_scoring.select(
        "view_id", "list_rank", "match_count", *WATCHLIST_COLUMNS
    )


def explorer_sample(
    scored: DataFrame, views: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Take a deterministic sample of each explorer view's returns for its scatter plot."""
    sample = sample_rows(
        apply_view_filters(scored, views, "explorer", EXPLORER_FILTERS),
        ["view_id"],
        KEY,
        sample_size,
    )
    return sample.select(
        "view_id",
        *KEY,
        "match_count",
        *SAMPLE_COLUMNS,
        health_label().alias("health_label"),
    )


def gem_finder(
    gems: DataFrame, views: DataFrame, length: int = FINDER_LIMIT
) -> DataFrame:
    """Return the top-ranked gems per gem view. Views without a donation limit exclude the costliest 5% of all gems."""
    is_featured = col("list_rank") <= FEATURED_GEMS
    return get_top_matches(
        _affordable_gems(gems, views, GEM_FILTERS), best_first(), length
    ).select(
        "view_id",
        "list_rank",
        "match_count",
        is_featured.alias("is_featured"),
        *FINDER_COLUMNS,
    )


def gems_by_size(gems: DataFrame, views: DataFrame) -> DataFrame:
    """Rank all gems of each gem view within every size class range that contains them.

    A view with a size filter gets only that size. Other views get every range whose bounds occur among the gems.
    """
    distinct_sizes = {
        row.size_category for row in gems.select("size_category").distinct().collect()
    }
    sizes = [size for size in SIZE_CLASSES if size in distinct_sizes]
    ranges = [
        {"min_size": sizes[low], "max_size": sizes[high], "held": sizes[low : high + 1]}
        for low, high in combinations_with_replacement(range(len(sizes)), 2)
    ]
    views = views.withColumn("any_size", isnull("size_category"))
    matches = (
        _affordable_gems(gems, views, [*GEM_FILTERS, "size_category"], "any_size")
        .select(
            "*",
            explode_constant_rows(
                ranges, "min_size: string, max_size: string, held: array<string>"
            ),
        )
        .filter(
            array_contains("held", col("size_category"))
            & (col("any_size") | (array_size("held") == 1))
        )
    )
    group_keys = ["view_id", "min_size", "max_size"]
    ranked = number_rows(
        matches.select(*group_keys, *SIZE_LIST_COLUMNS),
        best_first(),
        "list_rank",
        group_keys,
    )
    return ranked.select(
        *group_keys,
        "list_rank",
        col("group_size").alias("match_count"),
        *SIZE_LIST_COLUMNS,
    )


def filter_options(master: DataFrame) -> DataFrame:
    """List each filter's distinct values, with years in descending order and all other values in byte order."""
    string_columns = [col(field).cast("string").alias(field) for field in OPTION_FIELDS]
    options = (
        master.unpivot([], string_columns, "field_name", "option_value")
        .dropna()
        .distinct()
    )
    latest_year_first = when(
        col("field_name") == "tax_year", col("option_value").try_cast("int")
    ).desc()
    return number_rows(
        options, [latest_year_first, "option_value"], "list_rank", ["field_name"]
    ).select("field_name", "option_value", "list_rank")


def _affordable_gems(
    gems: DataFrame, views: DataFrame, filters: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Run `apply_view_filters` for the gem views and keep gems whose required donation is within the view's range."""
    donation_column = "donation_to_stabilize"
    default_max_donation = collect_quantiles(
        gems, [donation_column], {"large": LARGE_DONATION_PER_MILLE}
    )[donation_column].large
    defaults = {"min_donation": 0, "max_donation": default_max_donation}
    views = views.withColumns(
        {
            limit: coalesce(nanvl(limit, number(None)), number(default))
            for limit, default in defaults.items()
        }
    )
    matches = apply_view_filters(
        gems, views, "gems", filters, *defaults, *extra_columns
    )
    return matches.filter(
        col(donation_column).between(col("min_donation"), col("max_donation"))
    )
