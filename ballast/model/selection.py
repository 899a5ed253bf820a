"""Model selection, cross-validation and out-of-time validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, stddev_pop

from ballast.functions.expressions import any_of, explode_rows, or_zero
from ballast.model.classifiers import (
    CANDIDATES,
    LOGISTIC,
    MAX_FIT_ROWS,
    RANDOM_FOREST,
    RiskModel,
    training_examples,
)
from ballast.model.evaluation import (
    EVALUATION_COLUMNS,
    evaluate,
    evaluate_by_year,
    evaluate_thresholds,
)
from ballast.model.features import MODEL_INPUTS, FeatureRecipe
from ballast.model.splits import FOLDS, LAST_TRAIN_YEAR, with_split
from ballast.operators.concurrency import run_concurrently
from ballast.operators.frames import combine_single_rows, union_all
from ballast.sources.scratch import checkpoint, materialize

# A model must exceed all of these targets to be accepted.
ACCEPTANCE_TARGETS = {
    "auc": 0.75,
    "risk_precision": 0.60,
    "risk_recall": 0.70,
    "risk_f1": 0.65,
    "cv_auc": 0.72,
}


@dataclass(frozen=True)
class ModelSelection:
    """The best model, the test metrics of all candidates, and the split dataset used to compare them."""

    best: RiskModel
    comparison: DataFrame
    examples: DataFrame
    max_fit_rows: int


def select_model(
    scored: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> ModelSelection:
    """Fit the candidates concurrently on the training split, downsampled to `max_fit_rows` if it is larger.

    Select the model with the highest AUC on the full test split, breaking ties by order in `candidates`.
    """
    spark = scored.sparkSession
    returns = materialize(scored.select(*MODEL_INPUTS))
    recipe, examples = run_concurrently(
        spark, partial(FeatureRecipe.fit, returns), partial(with_split, returns)
    )
    train, test = (
        examples.filter(col("split_name") == name) for name in ("train", "test")
    )
    training_set = training_examples(recipe, train, max_fit_rows, returns.count())

    def fit_and_predict(name: str) -> tuple[RiskModel, DataFrame]:
        model = RiskModel.fit(name, training_set)
        return model, _compute_predictions(model, test).withColumn("model", lit(name))

    models, predictions = zip(
        *run_concurrently(
            spark, *(partial(fit_and_predict, name) for name in candidates)
        ),
        strict=True,
    )
    results = checkpoint(
        evaluate(union_all(predictions), "risk_probability", ["model"])
    )
    auc_by_model = {row.model: row.auc for row in results.collect()}
    best_model = max(models, key=lambda model: auc_by_model.get(model.name) or 0)
    comparison = results.select(
        "model",
        lit(train.count()).cast("bigint").alias("train_rows"),
        col("row_count").alias("test_rows"),
        *EVALUATION_COLUMNS,
        (col("model") == best_model.name).alias("is_best"),
    )
    return ModelSelection(best_model, comparison, examples, max_fit_rows)


def cross_validate(selection: ModelSelection) -> DataFrame:
    """Refit the best model with each fold held out and return the per-fold AUC, its mean and standard deviation."""
    best_model = selection.best
    examples = selection.examples
    total_rows = examples.count()

    def predict_fold(fold: int) -> DataFrame:
        in_fold = col("fold_no") == fold
        training_set = training_examples(
            best_model.recipe,
            examples.filter(~in_fold),
            selection.max_fit_rows,
            total_rows,
        )
        model = RiskModel.fit(best_model.name, training_set)
        return _compute_predictions(model, examples.filter(in_fold)).withColumn(
            "fold_no", lit(fold)
        )

    predictions = run_concurrently(
        examples.sparkSession,
        *(partial(predict_fold, fold) for fold in range(1, FOLDS + 1)),
    )
    all_folds = Window.partitionBy()
    return evaluate(union_all(predictions), "risk_probability", ["fold_no"]).select(
        "fold_no",
        lit(best_model.name).alias("model"),
        (F.sum("row_count").over(all_folds) - col("row_count")).alias("train_rows"),
        col("row_count").alias("test_rows"),
        "auc",
        avg("auc").over(all_folds).alias("auc_mean"),
        stddev_pop("auc").over(all_folds).alias("auc_std"),
    )


def check_acceptance(comparison: DataFrame, cv_results: DataFrame) -> DataFrame:
    """Check the best model's test and cross-validation metrics against `ACCEPTANCE_TARGETS`, treating nulls as 0."""
    metrics = combine_single_rows(
        comparison.filter("is_best"), cv_results.agg(avg("auc").alias("cv_auc"))
    )
    checks = (
        {
            "metric": metric,
            "model": col("model"),
            "measured_value": or_zero(metric),
            "target_value": target,
        }
        for metric, target in ACCEPTANCE_TARGETS.items()
    )
    return metrics.select(explode_rows(checks)).withColumn(
        "passed", col("measured_value") > col("target_value")
    )


def decision_thresholds(selection: ModelSelection) -> DataFrame:
    """Evaluate the best model on the full test split at each threshold and flag the selected threshold."""
    predictions = selection.best.score(
        selection.examples.filter(col("split_name") == "test")
    )
    threshold_metrics = choose_threshold(
        evaluate_thresholds(predictions, "risk_probability")
    )
    return threshold_metrics.select(
        "threshold_pct",
        lit(selection.best.name).alias("model"),
        *threshold_metrics.columns[1:],
    )


def choose_threshold(threshold_metrics: DataFrame) -> DataFrame:
    """Flag the `evaluate_thresholds` row with the highest F1, restricted to rows that meet the targets if any do."""
    metrics = ("risk_precision", "risk_recall", "risk_f1")
    candidates = threshold_metrics.withColumn(
        "meets_targets",
        ~any_of(col(metric) <= ACCEPTANCE_TARGETS[metric] for metric in metrics),
    )
    rank_window = Window.orderBy(
        desc("meets_targets"), desc("risk_f1"), "threshold_pct"
    )
    return candidates.withColumn("is_chosen", row_number().over(rank_window) == 1)


def validate_over_time(
    scored: DataFrame,
    last_train_year: int = LAST_TRAIN_YEAR,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit a feature recipe and random forest on the training years only, then evaluate per later year and overall."""
    returns = materialize(scored.select(*MODEL_INPUTS))
    is_train_year = col("tax_year") <= last_train_year
    train = returns.filter(is_train_year)
    model = _fit_without_split(RANDOM_FOREST, train, max_fit_rows)
    return evaluate_by_year(
        model.score(returns.filter(~is_train_year)), "risk_probability"
    ).select(
        "period_name",
        lit(train.count()).cast("bigint").alias("train_rows"),
        col("row_count").alias("test_rows"),
        (col("tp") + col("fn")).alias("at_risk_rows"),
        *EVALUATION_COLUMNS,
    )


def logistic_weights(scored: DataFrame) -> DataFrame:
    """Return the class-balanced logistic model's intercept and standardised weights; empty if a class is absent."""
    returns = materialize(scored.select(*MODEL_INPUTS))
    weights = {}
    if returns.agg(F.min("at_risk") < F.max("at_risk")).first()[0]:
        model = _fit_without_split(LOGISTIC, returns, max_fit_rows=None)
        weights = dict(
            zip(
                model.recipe.names, model.classifier.coefficients.toArray(), strict=True
            )
        )
        weights["intercept"] = model.classifier.intercept
    schema = pa.schema({"feature": pa.string(), "weight": pa.float64()})
    return scored.sparkSession.createDataFrame(
        pa.table([list(weights), list(weights.values())], schema=schema)
    )


def _compute_predictions(model: RiskModel, returns: DataFrame) -> DataFrame:
    """Score in a separate job. In a union of several models' query plans, every task would load all of the models."""
    return materialize(model.score(returns).select("at_risk", "risk_probability"))


def _fit_without_split(
    name: str, returns: DataFrame, max_fit_rows: int | None
) -> RiskModel:
    return RiskModel.fit(
        name, training_examples(FeatureRecipe.fit(returns), returns, max_fit_rows)
    )
