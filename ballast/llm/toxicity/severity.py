"""Train a text severity model on labelled rows and use it to score a corpus.

The model is fitted on at most `max_fit_rows` labels, sampled by a hash of their id. Spark counts the words and stems
in the sampled texts and selects the `max_features` most strongly associated with the grade; only their counts are
collected. Scoring is a single pass over the full text of each document, without a shuffle.

Labels with no id, grade or matching document are ignored. Duplicate ids are resolved by taking the maximum grade and
the lexicographically greatest text. Null texts are treated as empty and score like a text with no known words. With
fewer than two distinct grades, every text gets the only grade present, or 0 if none is. Empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, when

from ballast.functions.expressions import map_lookup
from ballast.llm.batches import (
    make_batch_udf,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    split_text_batches,
)
from ballast.llm.frames import unpack_row, pack_row, stage_and_release, text_or_empty
from ballast.llm.toxicity.features import FeatureCounts, count_features
from ballast.llm.toxicity.ordinal import predict_exceedance, fit_cumulative_link
from ballast.operators.frames import sum_by
from ballast.operators.selection import sampling_hash

MAX_FIT_ROWS = 30_000
MAX_FEATURES = 10_000
# Minimum document frequency and chi-square statistic for a feature to be selected.
MIN_DOC_FREQUENCY = 2
MIN_CHI_SQUARE = 9.0
FLAGGED_GRADES = 3


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with `weights` for its `features` and ascending `thresholds` between the ascending `grades`."""

    features: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's grade `probabilities`, `mean` and `median` grade, and P(grade > 0) as `toxic`."""
        exceedance = predict_exceedance(
            count_features(texts, self.features)[1],
            len(texts),
            self.weights,
            self.thresholds,
        )
        probabilities = np.abs(np.diff(exceedance, prepend=1.0, append=0.0))
        results = {
            "probabilities": to_list_array(
                probabilities.ravel(), np.arange(len(texts) + 1) * len(self.grades)
            ),
            "mean": pa.array(probabilities @ self.grades),
            "median": pa.array(self.grades[(exceedance > 0.5).sum(axis=1)], pa.int32()),
            "toxic": pa.array(probabilities @ (self.grades > 0)),
        }
        return pa.StructArray.from_arrays(list(results.values()), list(results))


class _TrainingSet(NamedTuple):
    features: pa.Array
    counts: FeatureCounts
    grades: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    max_fit_rows: int = MAX_FIT_ROWS,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id and an integer grade, where 0 is non-toxic)."""
    return _fit_model(
        _build_training_set(docs, labels, grade_column, max_fit_rows, max_features)
    )


def fit_severity_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag_column: str = "toxic",
    max_fit_rows: int = MAX_FIT_ROWS,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a severity model from binary toxicity labels.

    An initial binary model learns weights for abusive words. Flagged texts are then graded from 1 to `FLAGGED_GRADES`
    by quantile of their abuse score, so the grades measure the amount of abuse, not a human judgement of severity.
    The final model is restricted to the initial model's features; otherwise it would mistake text length for severity.
    """
    training_set = _build_training_set(
        docs, labels, flag_column, max_fit_rows, max_features
    )
    counts, is_flagged = training_set.counts, training_set.grades > 0
    grades = is_flagged.astype(np.int64)
    if is_flagged.any() and not is_flagged.all():
        weights, _ = fit_cumulative_link(counts, len(training_set.features), grades)
        counts = FeatureCounts(
            *(column[weights[counts.feature] != 0] for column in counts)
        )
        abuse_scores = np.bincount(
            counts.row,
            np.maximum(weights, 0)[counts.feature] * counts.count,
            len(grades),
        )[is_flagged]
        grades[is_flagged] += np.searchsorted(
            np.quantile(abuse_scores, np.arange(1, FLAGGED_GRADES) / FLAGGED_GRADES),
            abuse_scores,
        )
    return _fit_model(_TrainingSet(training_set.features, counts, grades))


def score_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add `expected_severity`, the median `severity_grade`, `toxic_probability`, `is_toxic` and `grade_probabilities`.

    Toxic means a grade above 0. Probabilities assume a 50% prior for toxicity, and ties resolve to the lower grade.
    Duplicate rows are preserved. Other columns pass through unless an output column of the same name replaces them.
    """
    predict_udf = make_batch_udf(
        model.predict,
        "probabilities array<double>, mean double, median int, toxic double",
    )
    packed = pack_row(docs, severity=predict_udf(text_or_empty(text_column)))
    return unpack_row(
        packed,
        is_toxic=col("severity.median") > 0,
        toxic_probability=col("severity.toxic"),
        expected_severity=col("severity.mean"),
        severity_grade=col("severity.median"),
        grade_probabilities=col("severity.probabilities"),
    )


def _fit_model(training_set: _TrainingSet) -> SeverityModel:
    grades, levels = np.unique(training_set.grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        training_set.counts, len(training_set.features), levels
    )
    is_nonzero = weights != 0
    return SeverityModel(
        training_set.features.filter(is_nonzero),
        weights[is_nonzero],
        thresholds,
        grades if len(grades) else np.r_[0],
    )


def _build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    max_rows: int,
    max_features: int,
) -> _TrainingSet:
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade_column).cast("int")).alias("grade"))
        .dropna()
    )
    sampled_labels = doc_grades.orderBy(sampling_hash(["doc_id"]), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stage_and_release(
        labelled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )

    features = _select_features(sample, max_features)
    vectorise_udf = make_batch_udf(
        partial(_vectorise_texts, features), "features array<int>, counts array<int>"
    )
    vectorised = sample.select(
        "doc_id", "grade", vectorise_udf("text").alias("found")
    ).select("doc_id", "grade", "found.*")
    table = vectorised.toArrow().sort_by("doc_id")
    feature_indices, counts = (
        table[name].combine_chunks() for name in ("features", "counts")
    )
    row_indices = np.repeat(
        np.arange(len(table)), np.diff(get_offsets(feature_indices))
    )
    matrix = FeatureCounts(
        row_indices,
        feature_indices.flatten().to_numpy().astype(np.intp),
        counts.flatten().to_numpy(),
    )
    return _TrainingSet(features, matrix, table["grade"].to_numpy())


def _select_features(sample: DataFrame, max_features: int) -> pa.Array:
    """Select the top features by Pearson's chi-square of their grade distribution against the overall distribution."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return pa.array([], pa.string())
    grade_share = map_lookup(
        "grade",
        {
            grade: count / sum(grade_counts.values())
            for grade, count in grade_counts.items()
        },
    )
    batch_counts = sample.mapInArrow(
        _count_texts_by_grade, "feature string, grade int, texts long"
    )
    doc_frequency = F.sum("texts")
    chi_square = F.round(
        F.sum(col("texts") ** 2 / grade_share) / doc_frequency - doc_frequency, 6
    )
    ranked_features = (
        sum_by(batch_counts, ["feature", "grade"], ["texts"])
        .groupBy("feature")
        .agg(when(doc_frequency >= MIN_DOC_FREQUENCY, chi_square).alias("chi_square"))
        .filter(col("chi_square") >= MIN_CHI_SQUARE)
        .orderBy(desc("chi_square"), "feature")
    )
    return pa.array(
        [row.feature for row in ranked_features.take(max_features)], pa.string()
    )


def _count_texts_by_grade(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        feature_names, counts = count_features(batch["text"])
        pairs = pa.table(
            {"feature": counts.feature, "grade": batch["grade"].take(counts.row)}
        )
        totals = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = {
            "feature": feature_names.take(totals["feature"]),
            "grade": totals["grade"],
            "texts": totals["count_all"],
        }
        yield from pa.table(columns).to_batches()


def _vectorise_texts(features: pa.Array, texts: pa.Array) -> pa.Array:
    _, counts = count_features(texts, features)
    offsets = lengths_to_offsets(np.bincount(counts.row, minlength=len(texts)))
    list_arrays = [
        to_list_array(values.astype(np.int32), offsets)
        for values in (counts.feature, counts.count)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])
