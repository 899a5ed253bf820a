"""Diagnostic queries that support the choice of risk model, label and score."""

from pyspark.sql import DataFrame, SparkSession

from ballast.analysis import evidence
from ballast.model.features import NUMERIC_FEATURES
from ballast.plans import reports
from ballast.plans.master import ensure_master
from ballast.queries import inputs
from ballast.sources.warehouse import Warehouse


def model_evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model evidence tables and return a summary of class balance and notable features."""
    warehouse = Warehouse.temporary(spark)
    return reports.model_evidence_report(
        warehouse, ensure_master(warehouse, inputs.read_filings(spark, data_dir))
    )


def feature_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of the model features to measure departure from normality."""
    return evidence.feature_shape(inputs.scored(spark, data_dir))


def decile_risk_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-risk rate by decile for six features to reveal threshold effects."""
    return evidence.decile_risk_curves(
        inputs.stage_scored_master(spark, data_dir, "at_risk", *evidence.CURVE_FEATURES)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return evidence.feature_correlations(inputs.scored(spark, data_dir))


def label_threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the panel at or below each distress label threshold."""
    return evidence.label_threshold_shares(inputs.scored(spark, data_dir))


def feature_boxes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, grouped by the at-risk label."""
    return evidence.feature_boxes_by_label(
        inputs.stage_scored_master(spark, data_dir, "at_risk", *NUMERIC_FEATURES)
    )


def feature_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by effect size between at-risk filings and the rest."""
    return evidence.feature_effect_sizes(inputs.scored(spark, data_dir))


def reserve_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of distress for reserves below 1, 3, 6 and 12 months."""
    return evidence.reserve_threshold_table(inputs.scored(spark, data_dir))


def score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the resilience score as a predictor of distress, including its exact ROC AUC."""
    return evidence.score_evaluation(inputs.scored(spark, data_dir))


def flagged_org_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether organisations flagged as at risk in the early years had worse outcomes in later years."""
    return evidence.flagged_org_outcomes(inputs.scored(spark, data_dir))
