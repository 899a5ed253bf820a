"""Queries for the risk classifier's features, training, validation and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ballast.model import selection
from ballast.model.features import MODEL_INPUTS, FeatureRecipe
from ballast.model.splits import with_split
from ballast.plans import training
from ballast.queries import inputs
from ballast.schema import KEY
from ballast.sources.warehouse import Warehouse


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each filing's features by imputing missing values, encoding the NTEE group and standardising."""
    scored = inputs.stage_scored_master(spark, data_dir, *MODEL_INPUTS)
    return FeatureRecipe.fit(scored).feature_table(scored)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's train/test split and cross-validation fold, stratified by label."""
    return with_split(inputs.scored(spark, data_dir).select(*KEY, "at_risk"))


def risk_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four classifiers, publish the best with its metrics, and compare them on held-out filings."""
    return _train_and_publish(spark, data_dir).read(training.MODEL_COMPARISON)


def model_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the best classifier's test and cross-validation results against five acceptance criteria."""
    return _train_and_publish(spark, data_dir).read(training.MODEL_ACCEPTANCE)


def risk_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the best classifier's precision-recall curve and the threshold chosen to meet the targets."""
    selection_result = selection.select_model(inputs.scored(spark, data_dir))
    return training.publish_thresholds(Warehouse.temporary(spark), selection_result)


def next_year_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the next-year at-risk probability for each filing from 2022."""
    return training.publish_forecast(
        Warehouse.temporary(spark), inputs.scored(spark, data_dir)
    )


def risk_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the best classifier's at-risk probabilities with the master table rows and return them per filing."""
    scored = inputs.scored(spark, data_dir)
    selection_result = selection.select_model(scored)
    predictions = training.publish_probabilities(
        Warehouse.temporary(spark), selection_result, scored
    )
    return predictions.select(
        *KEY,
        "at_risk",
        "split_name",
        lit(selection_result.best.name).alias("model"),
        "risk_probability"
    )


def risk_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's top 20 features by importance, read from its published metrics file."""
    warehouse = Warehouse.temporary(spark)
    training.publish_metrics(
        warehouse, selection.select_model(inputs.scored(spark, data_dir))
    )
    return training.read_feature_importances(warehouse)


def risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the best classifier to check that it generalises."""
    return selection.cross_validate(
        selection.select_model(inputs.scored(spark, data_dir))
    )


def temporal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the years up to 2021 and test it on each later year to check stability over time."""
    return selection.validate_over_time(inputs.scored(spark, data_dir))


def logistic_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a class-balanced logistic regression fitted on the full panel."""
    return selection.logistic_weights(inputs.scored(spark, data_dir))


def new_release_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly delivered filings with a saved model trained only on earlier releases."""
    warehouse = Warehouse.temporary(spark)
    training.publish_model(
        warehouse, selection.select_model(inputs.scored(spark, data_dir)).best
    )
    predictions = training.score_releases(
        warehouse, inputs.land_releases(spark, data_dir)
    )
    return predictions.select(*KEY, "sector", "at_risk", "risk_probability")


def _train_and_publish(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    scored = inputs.scored(spark, data_dir)
    training.publish_selection(warehouse, selection.select_model(scored), scored)
    return warehouse
