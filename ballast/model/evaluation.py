"""Exact classification metrics for a numeric predictor of the distress label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from ballast.functions.expressions import or_zero, row_sum
from ballast.operators.frames import ALL, explode_groupings
from ballast.operators.ranks import running_total

EVALUATION_METRICS = ("auc", "risk_precision", "risk_recall", "risk_f1", "accuracy")
EVALUATION_COLUMNS = ("tp", "fp", "fn", "tn", *EVALUATION_METRICS)


def evaluate(
    df: DataFrame,
    score_column: str,
    group_columns: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Compute `row_count`, the confusion matrix, ROC AUC and derived classification metrics per group.

    A score above the threshold predicts `at_risk`. AUC is the probability that a positive example scores higher than
    a negative one, with ties counting half. It is computed from a running count over the distinct scores, which avoids
    both generating pairs and downsampling the curve. AUC is null if either class is absent.
    """
    label_counts = running_total(
        _count_labels(df, *group_columns, score_column),
        [score_column],
        "negatives",
        "negatives_so_far",
        group_columns,
    )
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    counts = label_counts.groupBy(*group_columns).agg(
        F.sum(positives + negatives).alias("row_count"),
        *_confusion_matrix_aggs(col(score_column) > threshold),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
    return _with_classification_metrics(
        counts, "risk_precision", "risk_recall", "risk_f1", "accuracy"
    )


def evaluate_thresholds(df: DataFrame, probability_column: str) -> DataFrame:
    """Compute the confusion matrix and metrics for each `threshold_pct` from 1 to 99, using counts per 1% bucket."""
    # Floating-point error can put a probability on a threshold in the wrong bucket, so check against the thresholds.
    estimated_pct = (col(probability_column) * 100).cast("int")
    exceeded_pct = (
        estimated_pct
        - 1
        + row_sum(
            (col(probability_column) > (estimated_pct + offset) / 100).cast("int")
            for offset in (0, 1)
        )
    )
    counts = (
        _count_labels(df, exceeded_pct.alias("exceeded_pct"))
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("threshold_pct")
        .agg(
            F.sum(col("positives") + col("negatives")).alias("test_rows"),
            F.sum("positives").alias("at_risk_rows"),
            *_confusion_matrix_aggs(col("exceeded_pct") >= col("threshold_pct")),
        )
    )
    return _with_classification_metrics(
        counts, "risk_precision", "risk_recall", "risk_f1", "false_positive_rate"
    )


def evaluate_by_year(
    df: DataFrame, score_column: str, threshold: float = 0.5
) -> DataFrame:
    """Run `evaluate` for each tax year and for all years combined, identified by `period_name`."""
    periods = explode_groupings(df, ["tax_year", ALL]).withColumnRenamed(
        "group_name", "period_name"
    )
    return evaluate(periods, score_column, ["period_name"], threshold)


def _count_labels(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        count_if(col("at_risk") == 1).alias("positives"),
        count_if(col("at_risk") == 0).alias("negatives"),
    )


def _confusion_matrix_aggs(predicted_positive: Column) -> list[Column]:
    cells = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
        "tn": (~predicted_positive, "negatives"),
    }
    return [
        F.sum(when(condition, col(count_column)).otherwise(0)).alias(name)
        for name, (condition, count_column) in cells.items()
    ]


def _with_classification_metrics(counts: DataFrame, *metric_names: str) -> DataFrame:
    """Add the named metrics, derived from the confusion matrix. Undefined metrics default to 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    fractions = {
        "risk_precision": (tp, tp + fp),
        "risk_recall": (tp, tp + fn),
        "risk_f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "false_positive_rate": (fp, fp + tn),
    }
    return counts.withColumns(
        {name: or_zero(try_divide(*fractions[name])) for name in metric_names}
    )
