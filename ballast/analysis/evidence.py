"""Diagnostics for risk model selection: feature distributions, and how features and the score relate to the label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ballast.functions.expressions import (
    clip,
    map_lookup,
    or_zero,
    count_non_null,
    sample_deviation,
)
from ballast.functions.risk import LABEL_THRESHOLDS, MODERATE_SCORE
from ballast.model.evaluation import evaluate_by_year
from ballast.model.features import NUMERIC_FEATURES
from ballast.model.splits import LAST_TRAIN_YEAR
from ballast.operators.distributions import BOX_COLUMNS, box_stats, quantile_bins
from ballast.operators.frames import (
    combine_single_rows,
    unpivot_metrics,
    append_null_row,
)

SHAPE_FEATURES = (*NUMERIC_FEATURES, "reserve_months", "surplus_margin")
CURVE_FEATURES = (
    "reserve_months",
    "grant_dependency",
    "surplus_margin",
    "debt_ratio",
    "org_age",
    "log_revenue",
)
RESERVE_THRESHOLDS = (1, 3, 6, 12)
MIN_FEATURES_PRESENT = len(NUMERIC_FEATURES) // 2


def feature_shape(master: DataFrame) -> DataFrame:
    """Compute sample skewness and excess kurtosis per feature by bias-correcting Spark's population statistics."""
    n = count("value").cast("double")

    def guard_statistic(min_count: int, statistic: Column) -> Column:
        return (
            when(n < min_count, None)
            .when(F.min("value") == F.max("value"), 0.0)
            .otherwise(statistic)
        )

    skewness = F.skewness("value") * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.kurtosis("value") + 6)
    values = unpivot_metrics(
        append_null_row(master.select(*SHAPE_FEATURES)), SHAPE_FEATURES
    )
    return values.groupBy(col("metric").alias("feature")).agg(
        count("value").alias("value_count"),
        guard_statistic(3, skewness).alias("skewness"),
        guard_statistic(4, kurtosis).alias("excess_kurtosis"),
    )


def decile_risk_curves(scored: DataFrame) -> DataFrame:
    """Compute the at-risk rate per decile of six features, to reveal threshold effects a linear model would miss."""
    binned = quantile_bins(scored, CURVE_FEATURES, 10, keep=["at_risk"])
    return binned.groupBy(
        col("metric").alias("feature"), "bin_no", "bin_low", "bin_high"
    ).agg(
        ((col("bin_low") + col("bin_high")) / 2).alias("bin_mid"),
        count("*").alias("row_count"),
        avg("at_risk").alias("at_risk_rate"),
    )


def feature_correlations(master: DataFrame) -> DataFrame:
    """Compute pairwise-complete Pearson correlations between features, excluding returns with mostly null features.

    Each feature is paired with the ones before it, and the pairs are partially aggregated before the shuffle.
    This compiles to one short loop. A column per pair would be too wide for codegen, and ten times slower.
    """
    features = sorted(NUMERIC_FEATURES)
    returns = master.select(features).filter(
        count_non_null(features) >= MIN_FEATURES_PRESENT
    )
    pairs = (
        append_null_row(returns)
        .select(array(features).alias("values"))
        .select("values", posexplode("values").alias("b", "b_value"))
        .select(
            "b",
            "b_value",
            posexplode(F.slice("values", 1, col("b"))).alias("a", "a_value"),
        )
    )
    x = when(isnotnull("b_value"), col("a_value"))
    y = when(isnotnull("a_value"), col("b_value"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlations = pairs.groupBy("a", "b").agg(
        count(x).alias("pair_count"),
        when(both_vary, clip(pearson, -1, 1)).alias("correlation"),
    )
    names = lit(features)
    return correlations.select(
        get(names, "a").alias("feature_a"),
        get(names, "b").alias("feature_b"),
        "pair_count",
        "correlation",
    )


def label_threshold_shares(master: DataFrame) -> DataFrame:
    """Compute the count and share of returns at or below each distress label threshold, and the count equal to it."""
    values = unpivot_metrics(
        append_null_row(master.select(*LABEL_THRESHOLDS)), LABEL_THRESHOLDS
    )
    value = col("value")
    threshold = col("threshold")
    at_or_below = count_if(value <= threshold)
    return (
        values.withColumn("threshold", map_lookup("metric", LABEL_THRESHOLDS))
        .groupBy("metric", "threshold")
        .agg(
            count(value).alias("value_count"),
            at_or_below.alias("at_or_below_rows"),
            count_if(value == threshold).alias("on_threshold_rows"),
            try_divide(at_or_below, count(value)).alias("at_or_below_share"),
        )
    )


def feature_boxes_by_label(scored: DataFrame) -> DataFrame:
    """Compute box plot statistics for each feature, grouped by the `at_risk` label."""
    box_plots = box_stats(scored, NUMERIC_FEATURES, ["at_risk"])
    return box_plots.select(col("metric").alias("feature"), "at_risk", *BOX_COLUMNS)


def feature_effect_sizes(scored: DataFrame) -> DataFrame:
    """Rank features by Cohen's d between at-risk and stable returns."""
    values = unpivot_metrics(
        append_null_row(scored.select("at_risk", *NUMERIC_FEATURES)),
        NUMERIC_FEATURES,
        ["at_risk"],
    )
    stable, at_risk = (when(col("at_risk") == label, col("value")) for label in (0, 1))
    class_stats = values.groupBy(col("metric").alias("feature")).agg(
        avg(stable).alias("mean_stable"),
        avg(at_risk).alias("mean_at_risk"),
        sqrt(
            (sample_deviation(stable) ** 2 + sample_deviation(at_risk) ** 2) / 2
        ).alias("pooled_sd"),
    )
    mean_diff = F.abs(col("mean_at_risk") - col("mean_stable"))
    effect_sizes = class_stats.withColumn(
        "cohens_d", or_zero(try_divide(mean_diff, "pooled_sd"))
    )
    return effect_sizes.withColumn(
        "effect_rank", row_number().over(Window.orderBy(desc("cohens_d"), "feature"))
    )


def reserve_threshold_table(scored: DataFrame) -> DataFrame:
    """Compare the at-risk rate below each reserve threshold with the rate at or above it."""
    returns = append_null_row(scored.select("reserve_months", "at_risk"))
    is_below = col("reserve_months") < col("threshold_months")
    return (
        returns.withColumn("threshold_months", explode(lit(list(RESERVE_THRESHOLDS))))
        .groupBy("threshold_months")
        .agg(
            count_if(is_below).alias("below_rows"),
            count_if(~is_below).alias("other_rows"),
            avg(when(is_below, col("at_risk"))).alias("below_rate"),
            avg(when(~is_below, col("at_risk"))).alias("other_rate"),
        )
        .withColumn("risk_ratio", try_divide("below_rate", "other_rate"))
    )


def score_evaluation(scored: DataFrame) -> DataFrame:
    """Evaluate how well a low resilience score predicts the distress label, per tax year and overall."""
    predictions = scored.filter(isnotnull("resilience_score")).withColumn(
        "fragility", -col("resilience_score")
    )
    return evaluate_by_year(predictions, "fragility", threshold=-MODERATE_SCORE)


def flagged_org_outcomes(
    scored: DataFrame, cutoff_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Aggregate organisations' latest outcomes after `cutoff_year` by their last `at_risk` label up to that year."""
    snapshot = struct("tax_year", "at_risk", "resilience_score")
    is_early = col("tax_year") <= cutoff_year
    org_histories = scored.groupBy("ein").agg(
        F.max(when(is_early, snapshot)).alias("early"),
        F.max(when(~is_early, snapshot)).alias("late"),
    )
    early_score = col("early.resilience_score")
    late_score = col("late.resilience_score")
    both_scored = early_score.isNotNull() & late_score.isNotNull()
    return (
        org_histories.dropna()
        .groupBy(col("early.at_risk").alias("early_at_risk"))
        .agg(
            count("*").alias("org_count"),
            avg("late.at_risk").alias("late_at_risk_rate"),
            count_if(both_scored).alias("scored_orgs"),
            avg(when(both_scored, early_score)).alias("mean_early_score"),
            avg(when(both_scored, late_score)).alias("mean_late_score"),
            avg((late_score < early_score).cast("int")).alias("worsened_share"),
        )
    )


def standout_features(
    scored: DataFrame, effect_sizes: DataFrame, shape_stats: DataFrame
) -> DataFrame:
    """Summarise the class balance and the top model features from `feature_effect_sizes` and `feature_shape` in one row."""
    at_risk = col("at_risk")
    class_balance = scored.agg(
        avg(at_risk).alias("at_risk_rate"),
        try_divide(count_if(at_risk == 0), count_if(at_risk == 1)).alias("class_ratio"),
    )
    top_feature = effect_sizes.filter(col("effect_rank") == 1)
    feature_skewness = shape_stats.filter(
        col("feature").isin(*NUMERIC_FEATURES) & isnotnull("skewness")
    )
    most_skewed = feature_skewness.orderBy(F.abs("skewness").desc(), "feature").limit(1)
    return combine_single_rows(
        class_balance,
        top_feature.select(
            col("feature").alias("top_feature"),
            col("cohens_d").alias("top_effect_size"),
        ),
        most_skewed.select(col("feature").alias("most_skewed_feature"), "skewness"),
    )
