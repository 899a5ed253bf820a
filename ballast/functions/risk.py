"""Column expressions for the distress label, the resilience score and the score tiers used in reports.

The tier rules intentionally differ in how they classify null scores and scores of exactly 40 or 70.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint

from ballast.functions.expressions import any_of, clip, first_label, is_true, row_sum

STRONG_SCORE = 70
MODERATE_SCORE = 40

# Each distress rule fires when its metric is strictly below its threshold.
DISTRESS_RULES = {
    "deep_deficit": ("surplus_margin", -0.10),
    "thin_reserves": ("reserve_months", 1.0),
    "assets_eroding": ("net_asset_growth", -0.20),
    "revenue_falling": ("revenue_growth", -0.25),
}
LABEL_THRESHOLDS = dict(DISTRESS_RULES.values())


@cache
def distress_flags() -> Mapping[str, Column]:
    """Return a boolean flag for each distress rule. The flag is false when the metric is null."""
    return {
        rule: is_true(col(metric) < threshold)
        for rule, (metric, threshold) in DISTRESS_RULES.items()
    }


@cache
def at_risk() -> Column:
    """Return 1 if any distress rule fires, otherwise 0."""
    return any_of(distress_flags().values()).cast("int")


@cache
def score_points() -> Mapping[str, Column]:
    """Compute the five components of the resilience score, worth up to 30, 20, 20, 15 and 15 points."""
    return {
        "reserve_points": clip(col("reserve_months") / 12, 0, 1) * 30,
        "diversity_points": clip(1 - col("grant_dependency"), 0, 1) * 20,
        "program_points": clip(col("program_expense_ratio"), 0, 1) * 20,
        "surplus_points": clip(col("surplus_margin") * 100, 0, 15),
        "debt_points": clip((1 - col("debt_ratio")) * 15, 0, 15),
    }


@cache
def resilience_score() -> Column:
    """Sum the score components, rounding half to even to one decimal place. Returns null if any component is null."""
    return rint(row_sum(score_points().values()) * 10) / 10


def explorer_tier() -> Column:
    """Classify the score as Strong (>= 70), Moderate (>= 40) or At Risk. Returns null for a null score."""
    score = col("resilience_score")
    return first_label(
        {
            "Strong": score >= STRONG_SCORE,
            "Moderate": score >= MODERATE_SCORE,
            "At Risk": score.isNotNull(),
        }
    )


def health_label() -> Column:
    """Like `explorer_tier`, but conservatively classify a null score as At Risk."""
    return coalesce(explorer_tier(), lit("At Risk"))


def map_tier() -> Column:
    """Classify the score as Stable (> 70), Watch (> 40) or At Risk. Returns null for a null score."""
    score = col("resilience_score")
    return first_label(
        {
            "Stable": score > STRONG_SCORE,
            "Watch": score > MODERATE_SCORE,
            "At Risk": score.isNotNull(),
        }
    )


def histogram_tier() -> Column:
    """Assign the score to a histogram bin. Lower bounds are exclusive, so a score of 0 returns null."""
    score = col("resilience_score")
    lower_bounds = {
        "Strong (70-100)": STRONG_SCORE,
        "Moderate (40-70)": MODERATE_SCORE,
        "At Risk (0-40)": 0,
    }
    return first_label(
        {tier: score > lower_bound for tier, lower_bound in lower_bounds.items()}
    )


def fallback_tier() -> Column:
    """Assign a tier from reserves and margin alone, for returns that cannot be scored."""
    reserve_months = col("reserve_months")
    margin = col("surplus_margin")
    return first_label(
        {
            "Stable": (reserve_months >= 6) & (margin >= 0),
            "Watch": (reserve_months >= 3) | (margin >= -0.05),
        },
        "At Risk",
    )
