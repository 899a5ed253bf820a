"""Panel KPIs and financial health metrics by state, sector, size, year and tier.

Ranks and shares use windows over aggregated data, which has only one row per sector, state or tier.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    rint,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from ballast.functions import risk
from ballast.functions.expressions import alias_columns, number
from ballast.operators.frames import (
    ALL,
    GROUP_COLUMNS,
    count_by,
    explode_groupings,
    combine_single_rows,
    sum_by,
)
from ballast.operators.quantiles import MEDIAN, exact_quantiles, collect_quantiles

SCORECARD_INPUTS = ("at_risk", "resilience_score", "reserve_months")

# At-risk rates above this threshold are also reported as "one in n".
NOTABLE_RISK_RATE = 0.2
SCORE_BIN_WIDTH = 2
MIN_SECTOR_ROWS = 500


def panel_facts(scored: DataFrame) -> DataFrame:
    """Summarise the panel's size and coverage in a single row."""
    years = array_join(sort_array(collect_set("tax_year")).cast("array<string>"), ",")
    group_counts = scored.groupBy("sector", "state", "tax_year").agg(*_risk_counts())
    return combine_single_rows(
        scored.agg(
            count("*").alias("row_count"), count_distinct("ein").alias("org_count")
        ),
        group_counts.agg(
            count_distinct("sector").alias("sector_count"),
            count_distinct("state").alias("state_count"),
            nullif(years, lit("")).alias("tax_years"),
            (F.sum("at_risk_rows") / F.sum("row_count")).alias("at_risk_rate"),
        ),
    )


def executive_kpis(scored: DataFrame) -> DataFrame:
    """Return the panel's financial health KPIs in a single row."""
    reserves = collect_quantiles(scored, ["reserve_months"], MEDIAN)["reserve_months"]
    row_count = count("*")
    at_risk_rate = avg("at_risk")
    return scored.agg(
        row_count.alias("row_count"),
        count_distinct("state").alias("state_count"),
        at_risk_rate.alias("at_risk_rate"),
        try_divide(
            count_if(col("resilience_score") >= risk.STRONG_SCORE), row_count
        ).alias("strong_share"),
        avg("resilience_score").alias("mean_score"),
        number(reserves.median_value).alias("median_reserve_months"),
        when(
            at_risk_rate > NOTABLE_RISK_RATE,
            rint(row_count / F.sum("at_risk")).cast("int"),
        ).alias("one_in_n"),
    )


def state_scorecard(scored: DataFrame) -> DataFrame:
    """Aggregate health metrics per state and rank the states by row count."""
    states = (
        scored.filter(isnotnull("state")).groupBy("state").agg(*_health_aggregates())
    )
    return states.withColumn(
        "volume_rank", row_number().over(Window.orderBy(desc("row_count"), "state"))
    )


def sector_scorecard(scored: DataFrame) -> DataFrame:
    """Aggregate health metrics per sector and flag the sectors with the highest and lowest mean score."""

    def is_first(order: Column) -> Column:
        return isnotnull("mean_score") & (
            row_number().over(Window.orderBy(order, "sector")) == 1
        )

    medians = exact_quantiles(
        scored, ["reserve_months"], {"median_reserve_months": 500}, ["sector"]
    )
    sectors = (
        scored.groupBy("sector")
        .agg(*_health_aggregates())
        .join(medians.drop("metric", "value_count"), "sector")
    )
    return sectors.withColumns(
        {
            "is_strongest": is_first(desc_nulls_last("mean_score")),
            "is_weakest": is_first(asc_nulls_last("mean_score")),
        }
    )


def resilience_histogram(scored: DataFrame) -> DataFrame:
    """Count scores by two-point bin and health tier. The last bin includes 100."""
    score = col("resilience_score")
    bin_low = least(
        (score / SCORE_BIN_WIDTH).cast("int") * SCORE_BIN_WIDTH,
        lit(100 - SCORE_BIN_WIDTH),
    )
    binned = scored.filter(score.isNotNull()).withColumns(
        {"bin_low": bin_low, "health_tier": risk.histogram_tier()}
    )
    return count_by(binned, ["bin_low", "health_tier"])


def tier_counts(scored: DataFrame) -> DataFrame:
    """Count returns per tier under each tier rule."""
    rules = {
        "explorer": risk.explorer_tier(),
        "badge": risk.health_label(),
        "map": risk.map_tier(),
        "scoreless": risk.fallback_tier(),
    }
    counts = count_by(
        scored.unpivot([], alias_columns(rules), "tier_rule", "tier"),
        ["tier_rule", "tier"],
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("tier_rule"))
    return counts.fillna("Unrated", "tier").withColumn("row_share", share)


def risk_rates(scored: DataFrame) -> DataFrame:
    """Compute row counts and at-risk rates per tax year, per size class and overall."""
    base_counts = scored.groupBy("tax_year", "size_category").agg(*_risk_counts())
    counts = sum_by(
        explode_groupings(base_counts, ["tax_year", "size_category", ALL]),
        GROUP_COLUMNS,
        ["row_count", "at_risk_rows"],
    )
    row_count = col("row_count")
    at_risk = col("at_risk_rows")
    return counts.withColumns(
        {
            "at_risk_rate": at_risk / row_count,
            "class_ratio": try_divide(row_count - at_risk, at_risk),
        }
    )


def sector_risk_rates(scored: DataFrame, min_rows: int = MIN_SECTOR_ROWS) -> DataFrame:
    """Rank sectors with at least `min_rows` rows by at-risk rate and compare each with the panel-wide rate."""
    global_window = Window.partitionBy()
    return (
        scored.groupBy("sector")
        .agg(*_risk_counts(), avg("at_risk").alias("at_risk_rate"))
        .withColumn(
            "overall_rate",
            F.sum("at_risk_rows").over(global_window)
            / F.sum("row_count").over(global_window),
        )
        .filter(col("row_count") >= min_rows)
        .withColumn("above_overall", col("at_risk_rate") > col("overall_rate"))
        .withColumn(
            "risk_rank",
            row_number().over(global_window.orderBy(desc("at_risk_rate"), "sector")),
        )
    )


def sector_extremes(sector_rates: DataFrame) -> DataFrame:
    """Return the highest-risk and lowest-risk sectors from `sector_risk_rates` in a single row."""
    return sector_rates.agg(
        count("*").alias("sector_count"),
        min_by("sector", "risk_rank").alias("riskiest_sector"),
        F.max("at_risk_rate").alias("highest_rate"),
        min_by("sector", struct("at_risk_rate", "sector")).alias("safest_sector"),
        F.min("at_risk_rate").alias("lowest_rate"),
    )


def _health_aggregates() -> list[Column]:
    return alias_columns(
        {
            "row_count": count("*"),
            "mean_score": avg("resilience_score"),
            "at_risk_rate": avg("at_risk"),
        }
    )


def _risk_counts() -> list[Column]:
    return alias_columns({"row_count": count("*"), "at_risk_rows": F.sum("at_risk")})
