"""Coverage and data quality metrics for the raw returns."""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ballast.analysis import panel
from ballast.functions.expressions import (
    first_label,
    is_true,
    alias_columns,
    explode_rows,
    or_zero,
    row_sum,
)
from ballast.functions.finance import RATIO_LIMIT, unlimited_ratios
from ballast.functions.risk import LABEL_THRESHOLDS
from ballast.model.features import NUMERIC_FEATURES
from ballast.operators.frames import (
    ALL,
    GROUP_COLUMNS,
    count_by,
    explode_groupings,
    sketch_merge_bucket,
    profile_metrics,
)
from ballast.operators.quantiles import MEDIAN, exact_quantiles
from ballast.schema import KEY
from ballast.sources.scratch import materialize

PROFILED_AMOUNTS = (
    "total_revenue_cy",
    "total_expenses_cy",
    "contributions_grants_cy",
    "total_assets_eoy",
    "net_assets_eoy",
    "employees",
)
KEY_RATIOS = (
    "grant_dependency",
    "program_expense_ratio",
    "surplus_margin",
    "debt_ratio",
    "fundraising_ratio",
    "salary_ratio",
)

# Prior-year figures that a return restates, mapped to their (restated, original) column suffixes.
RESTATED_FIGURES = {
    "total_revenue": ("py", "cy"),
    "contributions_grants": ("py", "cy"),
    "program_service_rev": ("py", "cy"),
    "total_expenses": ("py", "cy"),
    "net_revenue": ("py", "cy"),
    "total_assets": ("boy", "eoy"),
    "total_liabilities": ("boy", "eoy"),
    "net_assets": ("boy", "eoy"),
}

# Exclusive lower bound of each band, as a percentage of missing values.
MISSING_BANDS = {"high": 20, "medium": 5}

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def cleaning_funnel(
    filings: DataFrame, years: panel.YearRange = panel.PANEL_YEARS
) -> DataFrame:
    """Count the rows and organisations remaining after each cleaning step, in a single scan."""
    step_filters = {
        "latest": lit(True),
        "panel_years": years.cover(),
        "positive_revenue": panel.is_positive("total_revenue_cy"),
        "positive_expenses": panel.is_positive("total_expenses_cy"),
    }
    cumulative_filters = zip(
        step_filters, accumulate(step_filters.values(), operator.and_), strict=True
    )
    latest = panel.latest_with_counts(
        filings.select(
            *KEY, *panel.DEDUP_ORDER_COLUMNS, "total_revenue_cy", "total_expenses_cy"
        )
    )
    per_org = latest.groupBy("ein").agg(
        F.sum("version_count").alias("raw"),
        *(count_if(passed).alias(step) for step, passed in cumulative_filters),
    )

    steps = ["raw", *step_filters]
    totals = per_org.agg(
        *(or_zero(F.sum(step)).alias(f"{step}_rows") for step in steps),
        *(count_if(col(step) > 0).alias(f"{step}_orgs") for step in steps),
    )
    funnel_rows = (
        {
            "step_no": step_no,
            "step_name": step,
            "row_count": col(f"{step}_rows"),
            "org_count": col(f"{step}_orgs"),
            "dropped_rows": col(f"{previous}_rows") - col(f"{step}_rows"),
        }
        for step_no, (previous, step) in enumerate(
            zip(["raw", *steps[:-1]], steps, strict=True), start=1
        )
    )
    return totals.select(explode_rows(funnel_rows))


def release_coverage(filings: DataFrame) -> DataFrame:
    """Count raw rows per release and tax year, with the share of each release that has an activity code."""
    counts = filings.groupBy("release_file", "tax_year").agg(
        count("*").alias("row_count"), count("ntee_cd").alias("coded_rows")
    )
    release_window = Window.partitionBy("release_file")
    file_rows = F.sum("row_count").over(release_window)
    coded_rows = F.sum("coded_rows").over(release_window)
    return counts.withColumns(
        {"file_rows": file_rows, "file_coded_rate": coded_rows / file_rows}
    )


def org_year_coverage(filings: DataFrame) -> DataFrame:
    """Count organisations by the number of distinct tax years they filed."""
    years_per_org = filings.groupBy("ein").agg(
        count_distinct("tax_year").alias("years_present")
    )
    counts = count_by(years_per_org, ["years_present"], "org_count")
    return counts.withColumn(
        "org_share", col("org_count") / F.sum("org_count").over(Window.partitionBy())
    )


def approx_org_counts(filings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct organisations per release, tax year and state, and overall, in a single scan."""
    returns = filings.withColumns(
        {"org": xxhash64("ein"), "lane": sketch_merge_bucket()}
    )
    return (
        explode_groupings(returns, ["release_file", "tax_year", "state", ALL])
        .filter(isnotnull("group_name"))
        .groupBy(*GROUP_COLUMNS, "lane")
        .agg(
            count("*").alias("size"),
            hll_sketch_agg("org", SKETCH_PRECISION).alias("orgs"),
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.sum("size").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("orgs")).alias("org_estimate"),
        )
    )


def amount_profile(
    filings: DataFrame, years: panel.YearRange = panel.PANEL_YEARS
) -> DataFrame:
    """Compute summary statistics of the key amounts in the panel's deduplicated returns, before any correction."""
    latest = panel.keep_latest(filings.filter(years.cover()))
    amounts = materialize(panel.nullify_non_finite(latest.select(*PROFILED_AMOUNTS)))
    stats = profile_metrics(
        amounts,
        PROFILED_AMOUNTS,
        null_count=lambda value: count_if(value.isNull()),
        negative_count=lambda value: count_if(value < 0),
        min_value=F.min,
        mean_value=avg,
        max_value=F.max,
    )
    return stats.join(
        exact_quantiles(amounts, PROFILED_AMOUNTS, MEDIAN), "metric"
    ).select(
        col("metric").alias("column_name"),
        "value_count",
        "null_count",
        "negative_count",
        "min_value",
        "median_value",
        "mean_value",
        "max_value",
    )


def missing_rates(master: DataFrame) -> DataFrame:
    """Rank the model and label inputs that contain nulls by their missing rate."""
    total_rows = count("*")
    null_stats = profile_metrics(
        master,
        [*NUMERIC_FEATURES, *LABEL_THRESHOLDS],
        missing_rows=lambda value: total_rows - count(value),
        missing_pct=lambda value: try_divide(
            (total_rows - count(value)) * 100, total_rows
        ),
    )
    band = first_label(
        {
            name: col("missing_pct") > threshold
            for name, threshold in MISSING_BANDS.items()
        },
        "low",
    )
    rank = row_number().over(Window.orderBy(desc("missing_rows"), "metric"))
    ranked = null_stats.filter(col("missing_rows") > 0).withColumns(
        {"band": band, "missing_rank": rank}
    )
    return ranked.withColumnRenamed("metric", "feature")


def ratio_outlier_shares(master: DataFrame) -> DataFrame:
    """Compute the count and share of outliers, the minimum and the maximum of each key ratio before clipping."""
    return profile_metrics(
        master.withColumns(unlimited_ratios()),
        KEY_RATIOS,
        value_count=count,
        below_rows=lambda value: count_if(value < -RATIO_LIMIT),
        above_rows=lambda value: count_if(value > RATIO_LIMIT),
        outside_share=lambda value: try_divide(
            count_if(F.abs(value) > RATIO_LIMIT), count("*")
        ),
        min_value=F.min,
        max_value=F.max,
    )


def prior_year_reconciliation(master: DataFrame) -> DataFrame:
    """For each return with a prior-year return, count the restated figures that differ and report the largest mismatch.

    An organisation has one return per year, so the window partitions are small.
    """
    org_window = Window.partitionBy("ein").orderBy("tax_year")
    originals = {
        figure: lag(f"{figure}_{suffix}").over(org_window)
        for figure, (_, suffix) in RESTATED_FIGURES.items()
    }
    lagged = master.withColumns(
        {**originals, "year_before": lag("tax_year").over(org_window)}
    )

    pairs = {
        figure: (col(f"{figure}_{suffix}"), col(figure))
        for figure, (suffix, _) in RESTATED_FIGURES.items()
    }
    abs_diffs = {
        figure: F.abs(restated - original)
        for figure, (restated, original) in pairs.items()
    }

    def build_discrepancy(figure: str) -> Column:
        restated, original = pairs[figure]
        fields = {
            "worst_figure": figure,
            "restated_amount": restated,
            "original_amount": original,
        }
        return when(
            abs_diffs[figure] > 0,
            struct(*alias_columns({"order": -abs_diffs[figure], **fields})),
        )

    compared = lagged.filter(col("year_before") == col("tax_year") - 1).select(
        *KEY,
        row_sum(diff.isNotNull().cast("int") for diff in abs_diffs.values()).alias(
            "compared_figures"
        ),
        row_sum(is_true(diff > 0).cast("int") for diff in abs_diffs.values()).alias(
            "differing_figures"
        ),
        least(*map(build_discrepancy, pairs)).alias("worst"),
    )
    return compared.select("*", "worst.*").drop("worst", "order")


def mission_sector_agreement(returns: DataFrame) -> DataFrame:
    """Compare the mission-based and code-based sectors of coded returns from `panel.get_usable_returns`."""
    pair_counts = count_by(returns, ["code_sector", "mission_sector"]).filter(
        isnotnull("code_sector")
    )
    return pair_counts.withColumns(
        {
            "sector_share": col("row_count")
            / F.sum("row_count").over(Window.partitionBy("code_sector")),
            "agrees": col("code_sector") == col("mission_sector"),
        }
    )


def sector_sources(returns: DataFrame) -> DataFrame:
    """Count `panel.get_usable_returns` rows per sector, with the share classified by mission keywords alone."""
    counts = returns.groupBy("sector").agg(
        count("*").alias("row_count"),
        count("code_sector").alias("coded_rows"),
        count_if(isnull("code_sector")).alias("mission_rows"),
    )
    return counts.withColumns(
        {
            "mission_share": col("mission_rows") / col("row_count"),
            "panel_share": col("row_count")
            / F.sum("row_count").over(Window.partitionBy()),
        }
    )
