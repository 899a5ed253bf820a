"""Tests for the ordinal severity model: parameter recovery and held-out accuracy. The insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from ballast.llm import queries
from ballast.llm.toxicity.features import FeatureCounts
from ballast.llm.toxicity.ordinal import fit_cumulative_link
from ballast.llm.toxicity.severity import (
    fit_severity,
    fit_severity_from_flags,
    score_severity,
)
from tests.llm.corpus import (
    index_by_id,
    make_documents,
    make_documents_from_texts,
    read_table_rows,
    with_extra_columns,
)

INSULTS = {0: "", 1: "Blorp!", 2: "snarfle", 5: "grexnik"}


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(6)
    fillers = (
        " ".join(rng.choices(["tree", "river", "stone", "cloud"], k=8))
        for _ in range(400)
    )
    docs = make_documents_from_texts(
        spark,
        [f"{filler} {[*INSULTS.values()][i % 4]}" for i, filler in enumerate(fillers)],
    )
    return docs.withColumn(
        "grade", get(lit(list(INSULTS)), (col("doc_id") % 4).cast("int"))
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    edge_case_labels = spark.sql("VALUES (NULL, 5), (0L, NULL), (9999L, 5), (3L, 0)")
    labels = graded.select("doc_id", "grade").union(edge_case_labels)
    return fit_severity(
        with_extra_columns(graded.union(graded), "grade", "found"),
        labels,
        max_fit_rows=200,
    )


def test_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(7)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.0])
    features = rng.random((20_000, 4)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        FeatureCounts(*np.nonzero(features), np.ones(features.sum())), 4, levels
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.08
    )


def test_model_fitted_on_bounded_sample_grades_all_rows_correctly(graded, model):
    rows = score_severity(graded, model).collect()
    assert len(rows) == 400 and (np.diff(model.thresholds) > 0).all()
    for row in rows:
        assert (row.severity_grade, row.is_toxic) == (row.grade, row.grade > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, list(INSULTS))
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "?! ..."),
        (3, "tree " * 300_000 + "GREXNIK."),
        (None, "tree " * 300_000),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "row", "severity", "is_toxic"
    )
    scored_df = score_severity(docs.union(docs), model)
    assert scored_df.count() == 10
    actual = index_by_id(scored_df.distinct())
    assert {doc_id: row.severity_grade for doc_id, row in actual.items()} == {
        0: 0,
        1: 0,
        2: 0,
        3: 5,
        None: 0,
    }
    assert (actual[3].is_toxic, actual[3].severity) == (True, "severity")
    assert score_severity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("flags", "grade"), [("false", 0), ("grade = 0", 0), ("grade > 0", 1)]
)
def test_fewer_than_two_label_classes_produce_constant_model(graded, flags, grade):
    constant_model = fit_severity_from_flags(graded, graded.filter(flags), "grade")
    assert score_severity(graded, constant_model).select(
        "expected_severity"
    ).distinct().collect() == [(grade,)]


def test_predicts_held_out_toxicity_labels(spark, large_data):
    """Recall is limited because about 5% of flagged texts are noise with no abusive words for a model to detect."""
    docs, labels = (
        queries.read_corpus_table(spark, large_data, name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    fitted_model = fit_severity_from_flags(docs, labels.filter(~is_held_out))
    rows = score_severity(
        docs.join(labels.filter(is_held_out), "doc_id"), fitted_model
    ).collect()
    true_positives = sum(row.is_toxic and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.95 * sum(row.is_toxic for row in rows)
    assert sum(row.is_toxic == row.toxic for row in rows) > 0.98 * len(rows)
    assert {row.severity_grade for row in rows} == {0, 1, 2, 3}


def test_toxicity_severity_query_scores_every_document(spark, medium_data):
    actual = index_by_id(queries.toxicity_severity(spark, medium_data))
    labels = read_table_rows(medium_data, "labels")
    assert len(actual) == len(read_table_rows(medium_data, "documents"))
    assert sum(
        actual[label["doc_id"]].is_toxic == label["toxic"] for label in labels
    ) > 0.98 * len(labels)
