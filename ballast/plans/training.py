"""Train and publish the risk model, and score filings with the published model."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from ballast.analysis import panel
from ballast.model.classifiers import MAX_FIT_ROWS, RiskModel
from ballast.model.evaluation import EVALUATION_METRICS
from ballast.model.forecast import forecast_risk
from ballast.model.selection import (
    ModelSelection,
    check_acceptance,
    cross_validate,
    decision_thresholds,
)
from ballast.operators.concurrency import run_concurrently
from ballast.operators.joins import join_results
from ballast.plans.master import ingest_releases
from ballast.schema import KEY
from ballast.sources import files
from ballast.sources.releases import RELEASE_PATTERN
from ballast.sources.warehouse import Warehouse

RISK_MODEL = "risk_model"
MODEL_COMPARISON = "model_comparison"
MODEL_FOLDS = "model_folds"
MODEL_ACCEPTANCE = "model_acceptance"
MODEL_METRICS = "model_metrics"
DECISION_THRESHOLDS = "decision_thresholds"
FORECAST_MODEL = "forecast_model"
RISK_FORECASTS = "risk_forecasts"
RISK_PROBABILITIES = "risk_probabilities"
SCORED_RELEASES = "scored_releases"

NUM_REPORTED_FEATURES = 20
METRICS_FILE = "metrics.json"
METRICS_SCHEMA = """
    best_model string, cv_auc_mean double, cv_auc_std double, decision_threshold double,
    all_models array<struct<
        model: string, auc: double, risk_precision: double, risk_recall: double, risk_f1: double, accuracy: double>>,
    feature_importances map<string, double>"""


def publish_selection(
    warehouse: Warehouse, selection: ModelSelection, scored: DataFrame
) -> None:
    """Cross-validate the best model and publish it with its test results, decision threshold and risk probabilities."""
    folds, comparison, thresholds, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(MODEL_FOLDS, cross_validate(selection)),
        lambda: warehouse.publish(MODEL_COMPARISON, selection.comparison),
        lambda: warehouse.publish(DECISION_THRESHOLDS, decision_thresholds(selection)),
        lambda: publish_model(warehouse, selection.best),
        lambda: publish_probabilities(
            warehouse, selection, scored.select(*KEY, "at_risk", "resilience_score")
        ),
    )
    warehouse.publish(MODEL_ACCEPTANCE, check_acceptance(comparison, folds))
    publish_metrics(warehouse, selection, folds, thresholds)


def publish_thresholds(warehouse: Warehouse, selection: ModelSelection) -> DataFrame:
    """Publish the best model's results per decision threshold, and record the chosen threshold in the metrics file."""
    thresholds = warehouse.publish(DECISION_THRESHOLDS, decision_thresholds(selection))
    publish_metrics(warehouse, selection, thresholds=thresholds)
    return thresholds


def publish_forecast(
    warehouse: Warehouse, scored: DataFrame, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Publish the forecast model and the probability that each recent filing's organisation is at risk a year later."""
    model, forecasts = forecast_risk(scored, max_fit_rows=max_fit_rows)
    if model:
        publish_model(warehouse, model, FORECAST_MODEL)
    return warehouse.publish(RISK_FORECASTS, forecasts)


def publish_model(
    warehouse: Warehouse, model: RiskModel, name: str = RISK_MODEL
) -> None:
    """Save a model and commit it as the current version."""
    draft = warehouse.draft(name)
    model.save(warehouse.spark, draft.path)
    warehouse.commit(draft)


def load_model(warehouse: Warehouse, name: str = RISK_MODEL) -> RiskModel:
    """Load the current version of a model."""
    return RiskModel.load(warehouse.spark, warehouse.current(name).path)


def publish_probabilities(
    warehouse: Warehouse, selection: ModelSelection, scored: DataFrame
) -> DataFrame:
    """Publish the filings with the best model's `risk_probability` and a `split_name` that identifies training rows."""
    predictions = selection.best.score(selection.examples).select(
        *KEY, "split_name", "risk_probability"
    )
    return warehouse.publish(RISK_PROBABILITIES, join_results(scored, predictions, KEY))


def publish_metrics(
    warehouse: Warehouse,
    selection: ModelSelection,
    folds: DataFrame | None = None,
    thresholds: DataFrame | None = None,
) -> None:
    """Write the model selection metrics as JSON. Fields derived from an omitted `folds` or `thresholds` are null."""
    auc_mean, auc_std = (
        (None, None)
        if folds is None
        else folds.agg(F.max("auc_mean"), F.max("auc_std")).first()
    )
    results = selection.comparison.select("model", *EVALUATION_METRICS).orderBy(
        desc("auc"), "model"
    )
    metrics = {
        "best_model": selection.best.name,
        "cv_auc_mean": auc_mean,
        "cv_auc_std": auc_std,
        "decision_threshold": (
            None
            if thresholds is None
            else thresholds.filter("is_chosen").first().threshold_pct / 100
        ),
        "all_models": [row.asDict() for row in results.collect()],
        "feature_importances": dict(
            list(selection.best.importances().items())[:NUM_REPORTED_FEATURES]
        ),
    }
    draft = warehouse.draft(MODEL_METRICS)
    files.write_text(
        warehouse.spark, f"{draft.path}/{METRICS_FILE}", json.dumps(metrics, indent=2)
    )
    warehouse.commit(draft)


def read_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the current metrics file as a single nested row."""
    path = f"{warehouse.current(MODEL_METRICS).path}/{METRICS_FILE}"
    return warehouse.spark.read.json(
        path, METRICS_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def read_feature_importances(warehouse: Warehouse) -> DataFrame:
    """Return the features in the current metrics file, ranked by importance."""
    features = read_metrics(warehouse).select(
        col("best_model").alias("model"),
        explode("feature_importances").alias("feature", "importance"),
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("importance"), "feature")
    )
    return features.select(rank.alias("importance_rank"), "*")


def score_releases(
    warehouse: Warehouse,
    release_dir: str,
    pattern: str = RELEASE_PATTERN,
    years: panel.YearRange = panel.PANEL_YEARS,
) -> DataFrame:
    """Clean new releases independently of existing data, score them with the current model, and publish the result."""
    model = load_model(warehouse)
    scored = panel.with_risk(
        panel.build_master(
            ingest_releases(warehouse, release_dir, pattern), years, break_ties=True
        )
    )
    return warehouse.publish(SCORED_RELEASES, model.score(scored))
