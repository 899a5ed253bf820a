"""Tests for the risk classifier: train/test split, holdout evaluation and scoring with the saved model."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ballast.analysis import panel
from ballast.functions.risk import LABEL_THRESHOLDS
from ballast.model import forecast, selection
from ballast.model.evaluation import evaluate, evaluate_thresholds
from ballast.model.features import NUMERIC_FEATURES, FeatureRecipe
from ballast.model.splits import with_split
from ballast.plans import training
from ballast.queries import inputs, risk_model
from ballast.queries.catalogue import load_equivalent_sql
from ballast.schema import KEY
from ballast.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_column, run_sql
from tests.made_up import make_filing, make_dataframe, make_dirty_filings

REFERENCE_SQL = load_equivalent_sql()


def area_under_curve(pdf, score_col="risk_probability"):
    """Compute ROC AUC by brute force over all positive/negative pairs."""
    positive, negative = (
        pdf[pdf.at_risk == label][score_col].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def to_pandas(df):
    return df.toArrow().to_pandas()


def build_scored_returns(spark, filings):
    return panel.with_risk(panel.build_master(make_dataframe(spark, filings)))


@pytest.fixture(scope="module")
def chosen(spark, medium_data):
    return selection.select_model(inputs.scored(spark, medium_data))


@pytest.fixture
def trained_once(chosen, monkeypatch):
    """Patch model selection to return a cached result so the four candidates are trained only once."""
    monkeypatch.setattr(selection, "select_model", lambda scored_df: chosen)


@pytest.fixture(scope="module")
def odd_scored(spark):
    return materialize(build_scored_returns(spark, make_dirty_filings(1_000)))


def test_split_is_stratified_and_independent_of_partitioning(odd_scored):
    labels_df = odd_scored.select(*KEY, "at_risk")
    split_df = with_split(labels_df)
    assert_same_rows(with_split(labels_df.repartition(7, "tax_year")), split_df)
    for _, class_pdf in to_pandas(split_df).groupby("at_risk"):
        size = len(class_pdf)
        assert (class_pdf.split_name == "test").sum() == round(size / 5)
        assert class_pdf.fold_no.value_counts().to_dict() == {
            i: size // 5 + (i <= size % 5) for i in range(1, 6)
        }
        assert abs(class_pdf.ein.rank().corr(class_pdf.split_name == "test")) < 0.25


def test_evaluation_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"part": "mixed", "at_risk": rng.integers(0, 2, 500)})
    pdf["chance"] = (rng.integers(0, 8, 500) + 2 * pdf.at_risk) / 10
    single_class_pdf = pd.DataFrame({"part": ["calm"], "at_risk": [0], "chance": [0.5]})
    df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat([pdf, single_class_pdf]), preserve_index=False)
    )
    single_class, mixed = evaluate(df, "chance", ["part"]).orderBy("part").collect()

    flagged = pdf.chance > 0.5
    at_risk = pdf.at_risk == 1
    assert mixed.auc == pytest.approx(area_under_curve(pdf, "chance"))
    assert (mixed.risk_precision, mixed.risk_recall) == (
        at_risk[flagged].mean(),
        flagged[at_risk].mean(),
    )
    assert mixed.accuracy == (flagged == at_risk).mean()
    assert (
        single_class.auc,
        single_class.tn,
        single_class.risk_precision,
        single_class.risk_f1,
    ) == (None, 1, 0, 0)


def test_predicts_probability_for_every_filing(
    spark, medium_data, chosen, trained_once
):
    predictions = to_pandas(risk_model.risk_probabilities(spark, medium_data))
    labels = run_sql(REFERENCE_SQL["risk_labels"], medium_data).to_pandas()
    assert len(predictions) == len(labels) == len(predictions.merge(labels))
    assert predictions.risk_probability.between(0, 1).all()
    holdout_auc = area_under_curve(predictions[predictions.split_name == "test"])
    assert holdout_auc == pytest.approx(chosen.comparison.where("is_best").first().auc)


def test_feature_importances_round_trip_through_metrics_document(
    spark, medium_data, chosen, trained_once
):
    ranked = to_pandas(
        risk_model.risk_feature_importances(spark, medium_data)
    ).sort_values("importance_rank")
    importances = chosen.best.importances()
    assert (
        list(zip(ranked.feature, ranked.importance, strict=True))
        == list(importances.items())[:20]
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert not importances.keys() & {*LABEL_THRESHOLDS, "resilience_score"}


def test_saved_model_meets_auc_target_on_new_releases(spark, medium_data, trained_once):
    predictions = to_pandas(risk_model.new_release_scoring(spark, medium_data))
    assert len(predictions) > 500 and not predictions.duplicated(list(KEY)).any()
    assert area_under_curve(predictions) > 0.75


def test_loaded_model_matches_fitted_model_on_dirty_filings(
    spark, warehouse, chosen, odd_scored
):
    training.publish_model(warehouse, chosen.best)
    loaded_model = training.load_model(warehouse)
    assert_same_rows(loaded_model.score(odd_scored), chosen.best.score(odd_scored))
    assert (
        to_pandas(loaded_model.score(odd_scored)).risk_probability.between(0, 1).all()
    )

    unseen_code_score, null_code_score = collect_column(
        loaded_model.score(
            build_scored_returns(
                spark, [make_filing(ntee_cd="\N{SNOWMAN}"), make_filing(ntee_cd=None)]
            )
        ),
        "risk_probability",
    )
    assert unseen_code_score == null_code_score


def test_metric_equal_to_target_fails_acceptance(spark):
    metrics_sql = "true is_best, 'm' model, 0.75D auc, 0.61D risk_precision, 0.7D risk_recall, double(NULL) risk_f1"
    checks_df = selection.check_acceptance(
        spark.sql(f"SELECT {metrics_sql}"),
        spark.sql("VALUES (0.7D), (0.8D) AS folds(auc)"),
    )
    assert {
        row.metric: (row.measured_value, row.passed) for row in checks_df.collect()
    } == {
        "auc": (0.75, False),
        "risk_precision": (0.61, True),
        "risk_recall": (0.7, False),
        "risk_f1": (0, False),
        "cv_auc": (0.75, True),
    }


def test_decision_thresholds_are_exclusive(spark):
    thresholds = np.arange(101) / 100
    probabilities = np.concatenate(
        [thresholds, np.nextafter(thresholds, 0), np.nextafter(thresholds, 1)]
    )
    at_risk = (probabilities > 0.295).astype(int)
    df = spark.createDataFrame(pa.table({"chance": probabilities, "at_risk": at_risk}))
    results = (
        selection.choose_threshold(evaluate_thresholds(df, "chance"))
        .orderBy("threshold_pct")
        .collect()
    )
    flagged = [probabilities > pct / 100 for pct in range(1, 100)]
    assert [(row.tp, row.tp + row.fp) for row in results] == [
        (at_risk[mask].sum(), mask.sum()) for mask in flagged
    ]
    assert [row.threshold_pct for row in results if row.is_chosen] == [29]
    assert (
        results[28].meets_targets,
        results[-1].meets_targets,
        results[-1].false_positive_rate,
    ) == (True, False, 0)


def test_default_threshold_metrics_match_model_comparison(
    spark, medium_data, chosen, trained_once
):
    thresholds_df = risk_model.risk_decision_thresholds(spark, medium_data)
    common_cols = ["model", "test_rows", "tp", "fp", "fn", "tn", "risk_f1"]
    default_df = thresholds_df.where("threshold_pct = 50")
    best_df = chosen.comparison.where("is_best")
    assert_same_rows(default_df.select(common_cols), best_df.select(common_cols))
    assert (thresholds_df.count(), thresholds_df.where("is_chosen").count()) == (99, 1)


def test_next_year_forecast_trains_on_earlier_years(spark, medium_data):
    labels = run_sql(REFERENCE_SQL["risk_labels"], medium_data).to_pandas()[
        [*KEY, "at_risk"]
    ]
    next_year_labels = labels.assign(tax_year=labels.tax_year - 1).rename(
        columns={"at_risk": "next_at_risk"}
    )
    outcomes = labels.merge(next_year_labels, how="left")
    forecasts = to_pandas(risk_model.next_year_risk_forecast(spark, medium_data))
    assert (
        len(forecasts)
        == len(forecasts.merge(outcomes))
        == (labels.tax_year > 2021).sum()
    )
    assert set(forecasts.train_rows) == {
        outcomes[outcomes.tax_year <= 2021].next_at_risk.count()
    }
    assert (
        area_under_curve(
            forecasts.assign(at_risk=forecasts.next_at_risk), "forecast_probability"
        )
        > 0.72
    )


def test_forecast_is_empty_for_single_class(spark):
    scored_df = build_scored_returns(
        spark,
        [make_filing(ein="1", tax_year=year) for year in (2018, 2020, 2021, 2022)],
    )
    assert collect_column(
        forecast.with_next_year_label(scored_df), "next_at_risk", order="tax_year"
    ) == [None, 0, 0, None]
    model, forecasts_df = forecast.forecast_risk(scored_df)
    assert model is None and forecasts_df.isEmpty()


def test_random_forest_generalises_to_later_years(spark, medium_data):
    periods = to_pandas(risk_model.temporal_validation(spark, medium_data)).set_index(
        "period_name"
    )
    labels = run_sql(REFERENCE_SQL["risk_labels"], medium_data).to_pandas()
    holdout = labels[labels.tax_year > 2021]
    assert periods.test_rows.to_dict() == {
        **holdout.tax_year.astype(str).value_counts(),
        "all": len(holdout),
    }
    assert (periods.train_rows["all"], periods.at_risk_rows["all"]) == (
        len(labels) - len(holdout),
        holdout.at_risk.sum(),
    )
    assert periods.auc["all"] > 0.75


def test_logistic_weights_are_empty_for_single_class(odd_scored):
    assert selection.logistic_weights(odd_scored.where(col("at_risk") == 1)).isEmpty()


def test_constant_and_null_features_become_zero(spark):
    constant_df = materialize(
        build_scored_returns(spark, [make_filing() for _ in range(3)])
    )
    features = to_pandas(FeatureRecipe.fit(constant_df).feature_table(constant_df))
    assert (features[[*NUMERIC_FEATURES, "ntee_value"]] == 0).all(axis=None)
