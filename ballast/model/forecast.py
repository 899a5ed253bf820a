"""Forecast which organisations will be at risk one year after their tax return."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from ballast.functions.expressions import number
from ballast.functions.risk import LABEL_THRESHOLDS
from ballast.model.classifiers import (
    MAX_FIT_ROWS,
    RANDOM_FOREST,
    RiskModel,
    training_examples,
)
from ballast.model.features import MODEL_INPUTS, NUMERIC_FEATURES, FeatureRecipe
from ballast.model.splits import LAST_TRAIN_YEAR
from ballast.schema import KEY
from ballast.sources.scratch import materialize

# The metrics that define this year's label do not leak next year's, so they can be used as features here.
FORECAST_FEATURES = (*NUMERIC_FEATURES, *LABEL_THRESHOLDS)


def with_next_year_label(scored: DataFrame) -> DataFrame:
    """Add `next_at_risk`: the label of the organisation's return exactly one year later, or null if there is none."""
    next_year_window = Window.partitionBy("ein").orderBy("tax_year").rangeBetween(1, 1)
    return scored.withColumn("next_at_risk", F.max("at_risk").over(next_year_window))


def forecast_risk(
    scored: DataFrame,
    last_train_year: int = LAST_TRAIN_YEAR,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> tuple[RiskModel | None, DataFrame]:
    """Fit a random forest on training-period returns with known outcomes; add `forecast_probability` to later ones.

    Return None and an empty forecast if the training outcomes do not include both classes.
    """
    returns = materialize(
        with_next_year_label(scored.select(*MODEL_INPUTS, *LABEL_THRESHOLDS))
    )
    is_train_year = col("tax_year") <= last_train_year
    train = returns.filter(is_train_year & isnotnull("next_at_risk")).withColumn(
        "at_risk", col("next_at_risk")
    )
    train_rows, has_both_classes = train.agg(
        count("*"), F.min("at_risk") < F.max("at_risk")
    ).first()

    model = None
    predictions = returns.limit(0).withColumn("risk_probability", number(None))
    if has_both_classes:
        recipe = FeatureRecipe.fit(train, FORECAST_FEATURES)
        model = RiskModel.fit(
            RANDOM_FOREST, training_examples(recipe, train, max_fit_rows)
        )
        predictions = model.score(returns.filter(~is_train_year))
    return model, predictions.select(
        *KEY,
        "at_risk",
        "next_at_risk",
        lit(train_rows).cast("bigint").alias("train_rows"),
        col("risk_probability").alias("forecast_probability"),
    )
