"""Impute, encode and standardise classifier features using a preprocessing recipe that is saved with the model."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    stddev_pop,
    when,
)

from ballast.functions.expressions import map_lookup, alias_columns, number, or_zero
from ballast.operators.frames import profile_metrics
from ballast.operators.quantiles import MEDIAN, collect_quantiles
from ballast.schema import KEY

# The resilience score and the four metrics that define the label are excluded to prevent target leakage.
NUMERIC_FEATURES = (
    "grant_dependency",
    "program_revenue_share",
    "investment_share",
    "gov_grant_share",
    "program_expense_ratio",
    "fundraising_ratio",
    "salary_ratio",
    "debt_ratio",
    "asset_liability_ratio",
    "expense_growth",
    "contribution_growth",
    "org_age",
    "employees",
    "log_revenue",
    "log_assets",
)
MODEL_INPUTS = (*KEY, "at_risk", *NUMERIC_FEATURES, "ntee_group")
INDICATOR_PREFIX = "ntee_"


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted preprocessing parameters: imputation medians, NTEE groups, and feature means and standard deviations."""

    medians: dict[str, float]
    groups: list[str]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, returns: DataFrame, numeric_features: Sequence[str] = NUMERIC_FEATURES
    ) -> "FeatureRecipe":
        """Fit the recipe on tax returns. NTEE groups are single characters, so their cardinality stays low."""
        quantiles = collect_quantiles(returns, numeric_features, MEDIAN)
        medians = {
            name: quantiles[name].median_value or 0.0 for name in numeric_features
        }
        moments = profile_metrics(
            returns.withColumns(_impute_with_medians(medians)),
            numeric_features,
            mean=lambda value: or_zero(avg(value)),
            deviation=lambda value: when(
                F.min(value) < F.max(value), stddev_pop(value)
            ).otherwise(0),
        ).collect()
        group_counts = dict(returns.groupBy("ntee_group").count().collect())
        groups = sorted(group for group in group_counts if group is not None)
        group_shares = {
            INDICATOR_PREFIX + group: group_counts[group] / sum(group_counts.values())
            for group in groups
        }
        return cls(
            medians,
            groups,
            means={row.metric: row.mean for row in moments} | group_shares,
            deviations={row.metric: row.deviation for row in moments}
            | {
                name: math.sqrt(share * (1 - share))
                for name, share in group_shares.items()
            },
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureRecipe":
        """Deserialise a recipe written by `to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialise the recipe to JSON without loss of precision."""
        return json.dumps(asdict(self), indent=2)

    @property
    def names(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [*self.medians, *(INDICATOR_PREFIX + group for group in self.groups)]

    def with_vector(self, returns: DataFrame) -> DataFrame:
        """Add the `features` vector."""
        return returns.withColumn("features", array_to_vector(self.feature_array()))

    def feature_array(self) -> Column:
        """Build the array of standardised features. An NTEE group not seen during fitting sets no one-hot indicator."""
        ntee_group = col("ntee_group")
        indicators = {
            INDICATOR_PREFIX + group: ntee_group.eqNullSafe(group).cast("int")
            for group in self.groups
        }
        features = [
            self._standardised(name, value)
            for name, value in (_impute_with_medians(self.medians) | indicators).items()
        ]
        return array(features)

    def feature_table(self, scored: DataFrame) -> DataFrame:
        """Return the numeric features as columns, plus the name and value of each row's active one-hot indicator."""
        numeric_features = {
            name: self._standardised(name, value)
            for name, value in _impute_with_medians(self.medians).items()
        }
        active_values = {
            group: self._standardised(INDICATOR_PREFIX + group, lit(1))
            for group in self.groups
        }
        indicator = (
            map_lookup("ntee_group", active_values) if active_values else number(None)
        )
        return scored.select(
            *KEY,
            "at_risk",
            *alias_columns(numeric_features),
            when(
                indicator.isNotNull(), concat(lit(INDICATOR_PREFIX), "ntee_group")
            ).alias("ntee_feature"),
            indicator.alias("ntee_value"),
        )

    def _standardised(self, name: str, value: Column) -> Column:
        return (
            (value - self.means[name]) / self.deviations[name]
            if self.deviations[name]
            else lit(0.0)
        )


def _impute_with_medians(medians: dict[str, float]) -> dict[str, Column]:
    return {name: coalesce(name, lit(median)) for name, median in medians.items()}
