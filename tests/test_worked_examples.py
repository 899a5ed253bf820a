"""Tests of the analyses on small synthetic datasets, with expected results calculated by hand, independently of SQL."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pytest import approx

from ballast.analysis import (
    brand_map,
    changes,
    evidence,
    panel,
    peers,
    quality,
    scorecards,
    sector_study,
    shocks,
    stress,
    views,
)
from ballast.plans import reports
from ballast.sources.scratch import materialize
from tests.made_up import make_filing, make_dataframe


def table(spark, blank=(), /, **columns):
    """Build a DataFrame from `columns`, adding a null double column for each name in `blank` not already present."""
    null_columns = {
        name: lit(None).cast("double") for name in blank if name not in columns
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(null_columns)


def scored(spark, *returns):
    return materialize(
        panel.with_risk(panel.build_master(make_dataframe(spark, returns)))
    )


def index_by_key(df, key, *columns):
    """Return a dict mapping each row's `key` value to a tuple of its `columns` values."""
    return {row[0]: tuple(row[1:]) for row in df.select(key, *columns).collect()}


def shock_settings(spark, *rows):
    columns = ("scenario_id", "revenue_stream", "drop_pct")
    return make_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], "shock_settings"
    )


def test_feature_shape_uses_sample_skewness_and_kurtosis(spark):
    master_df = table(
        spark,
        evidence.SHAPE_FEATURES,
        employees=[1, 2, 3, 10],
        org_age=[4] * 4,
        debt_ratio=[1, 2, 3, None],
    )
    shapes = index_by_key(
        evidence.feature_shape(master_df),
        "feature",
        "value_count",
        "skewness",
        "excess_kurtosis",
    )
    assert shapes["employees"] == approx((4, 1.763633, 3.228), abs=1e-6)
    assert (shapes["org_age"], shapes["debt_ratio"], shapes["log_assets"]) == (
        (4, 0, 0),
        (3, 0, None),
        (0, None, None),
    )


def test_most_skewed_feature_is_selected_from_model_inputs(spark, warehouse):
    baseline_returns = [make_filing(employees=float(i * i)) for i in range(60)]
    report_df = reports.model_evidence_report(
        warehouse,
        scored(spark, *baseline_returns, make_filing(net_revenue_cy=-1_900_000.0)),
    )
    skewness = index_by_key(
        warehouse.read("feature_shape"), "feature", F.abs("skewness")
    )
    assert skewness["surplus_margin"] > skewness["employees"]
    assert index_by_key(report_df, "most_skewed_feature", "skewness") == {
        "employees": skewness["employees"]
    }
    assert report_df.first().class_ratio == 60


def test_correlations_use_pairwise_complete_rows(spark):
    constant = dict.fromkeys(evidence.NUMERIC_FEATURES[:6], [0.1, 0.1, 0.1, 0.1, None])
    varying = {
        "employees": [1, 2, 3, 4, 99],
        "org_age": [1, 3, 2, None, 99],
        "log_assets": [5, 5, 5, 1, 99],
    }
    pairs_df = evidence.feature_correlations(
        table(spark, evidence.NUMERIC_FEATURES, **constant, **varying)
    )
    correlations = index_by_key(
        pairs_df, concat_ws(" ", "feature_a", "feature_b"), "pair_count", "correlation"
    )
    assert len(correlations) == 105 and correlations["employees org_age"] == approx(
        (3, 0.5)
    )
    assert correlations["employees log_assets"] == approx((4, -(0.6**0.5)))
    assert (
        correlations["log_assets org_age"],
        correlations["debt_ratio employees"],
    ) == ((3, None), (0, None))


def test_effect_sizes_and_reserve_thresholds(spark):
    returns_df = table(
        spark,
        evidence.NUMERIC_FEATURES,
        at_risk=[0, 0, 1, 1],
        employees=[1, 3, 5, 7],
        reserve_months=[12, 2, 0, 3],
    )
    effects = index_by_key(
        evidence.feature_effect_sizes(returns_df), "feature", "cohens_d", "effect_rank"
    )
    assert (effects["employees"], effects["asset_liability_ratio"]) == (
        approx((4 / 2**0.5, 1)),
        (0, 2),
    )
    rates = index_by_key(
        evidence.reserve_threshold_table(returns_df),
        "threshold_months",
        "below_rows",
        "risk_ratio",
    )
    assert rates == {1: (1, 3), 3: (2, 1), 6: (3, None), 12: (3, None)}


def test_flagged_org_outcomes_use_latest_early_period_return_as_baseline(spark):
    returns_df = table(
        spark,
        ein=["a", "a", "a", "b", "b", "b", "only early"],
        tax_year=[2019, 2021, 2023, 2020, 2022, 2024, 2021],
        at_risk=[0, 1, 1, 0, 1, 0, 1],
        resilience_score=[90, 50, 30, 60, 10, 60, 5],
    )
    outcomes_df = evidence.flagged_org_outcomes(returns_df)
    columns = ("org_count", "late_at_risk_rate", "mean_early_score", "worsened_share")
    assert index_by_key(outcomes_df, "early_at_risk", *columns) == {
        1: (1, 1, 50, 1),
        0: (1, 0, 60, 0),
    }


def test_executive_kpis_scorecards_and_tiers(spark):
    returns_df = table(
        spark,
        ["surplus_margin"],
        sector=["Arts", "Arts", "Health", "Health", "Unrated"],
        state=["CA", "CA", "NY", None, "NY"],
        at_risk=[1, 0, 1, 0, 0],
        resilience_score=[40.0, 70.0, 0.0, 100.0, None],
        reserve_months=[1, 2, 4, 9, None],
    )
    assert scorecards.executive_kpis(returns_df).first() == (5, 2, 0.4, 0.4, 52.5, 3, 2)
    columns = ("median_reserve_months", "is_strongest", "is_weakest")
    sectors = index_by_key(scorecards.sector_scorecard(returns_df), "sector", *columns)
    assert sectors == {
        "Arts": (1.5, True, False),
        "Health": (6.5, False, True),
        "Unrated": (None, False, False),
    }
    states = index_by_key(
        scorecards.state_scorecard(returns_df), "state", "mean_score", "volume_rank"
    )
    assert states == {"CA": (55, 1), "NY": (0, 2)}
    tiers = index_by_key(
        scorecards.tier_counts(returns_df).filter("tier = 'At Risk'"),
        "tier_rule",
        "row_count",
    )
    assert tiers == {"explorer": (1,), "badge": (2,), "map": (2,), "scoreless": (3,)}


def test_sector_ranking_requires_at_least_500_returns(spark):
    sectors = ["Too small"] * 499 + ["Calm"] * 500 + ["Shaky"] * 501
    at_risk = [1] * 499 + [1] * 50 + [0] * 450 + [1] * 351 + [0] * 150
    returns_df = table(
        spark,
        sector=sectors,
        at_risk=at_risk,
        resilience_score=[100 - 90 * label for label in at_risk],
    )
    rates_df = scorecards.sector_risk_rates(returns_df)
    expected = {"Shaky": (0.6, True, 1), "Calm": (0.6, False, 2)}
    assert (
        index_by_key(rates_df, "sector", "overall_rate", "above_overall", "risk_rank")
        == expected
    )
    assert scorecards.sector_extremes(rates_df).first() == (
        2,
        "Shaky",
        351 / 501,
        "Calm",
        0.1,
    )
    boxplot_df = sector_study.sector_score_boxes(returns_df, min_rows=500)
    expected = {"Calm": (1, 100, 100, 50), "Shaky": (2, 10, 100, 0)}
    assert (
        index_by_key(
            boxplot_df,
            "sector",
            "score_rank",
            "median_value",
            "whisker_high",
            "outlier_count",
        )
        == expected
    )


def test_sector_size_pivot_requires_three_size_categories(spark):
    returns_df = table(
        spark,
        sector=["Wide"] * 4 + ["Narrow"] * 3,
        size_category=["<500K", "<500K", "1M-5M", "50M+", "<500K", "1M-5M", "50M+"],
        reserve_months=[1, 2, 5, 7, 1, 1, None],
    )
    assert sector_study.sector_size_pivot(returns_df, min_rows=1).collect() == [
        ("Wide", 1.5, None, 5, None, None, 7)
    ]


@pytest.fixture(scope="module")
def dependants(spark):
    """Build four returns, each with $960,000 in expenses and $1,000,000 in revenue, 0 to 100% of it from grants.

    After the grant shock, their net revenues are 40,000, -80,000, -110,000 and -260,000. The last three are then
    12, 4.4 and 1.8 months from insolvency.
    """
    cases = {
        "A": (0, 480_000),
        "B": (400_000, 80_000),
        "E": (500_000, 40_000),
        "X": (1_000_000, 40_000),
    }
    returns = (
        make_filing(
            ntee_cd=code,
            contributions_grants_cy=float(grants),
            net_assets_eoy=float(assets),
        )
        for code, (grants, assets) in cases.items()
    )
    return scored(spark, *returns)


def test_custom_shock_impact_and_recovery(spark, dependants):
    """At 5% annual growth, revenues of 880,000, 850,000 and 700,000 recover their deficits in 4, 5 and 10 years."""
    settings_df = shock_settings(
        spark, (1, shocks.GRANTS, 30), (2, shocks.GRANTS, 100), (3, shocks.GRANTS, 101)
    )
    impact_df = stress.custom_shock_impact(dependants, settings_df)
    by_scenario = index_by_key(
        impact_df,
        "scenario_id",
        "surviving_rows",
        "at_risk_rows",
        "critical_rows",
        "mean_revenue_lost",
    )
    assert (by_scenario[1], by_scenario[3]) == (approx((1, 2, 1, 0.1425)), (4, 0, 0, 0))

    recovery_df = stress.custom_shock_recovery(dependants, settings_df)
    by_year = index_by_key(
        recovery_df.filter("scenario_id = 1"),
        "recovery_years",
        "row_count",
        "mean_years",
        "median_years",
    )
    assert by_year == dict.fromkeys([4, 5, 10], (1, 19 / 3, 5))
    assert index_by_key(
        recovery_df, "scenario_id", "deficit_rows", "unrecovered_rows"
    ) == {1: (3, 0), 2: (3, 1)}


def test_exposure_depends_on_configured_streams_not_drop_percentages(spark, dependants):
    settings_df = shock_settings(
        spark,
        (1, shocks.GRANTS, 0),
        (1, shocks.INVESTMENTS, 90),
        (2, shocks.GRANTS, 101),
    )
    exposure_df = stress.custom_shock_exposure(dependants, settings_df)
    assert exposure_df.count() == 15
    ranks = index_by_key(exposure_df, "sector", "exposure_rank", "mean_dependency")
    assert ranks == {
        "Religion": (1, 0.55),
        "Healthcare": (2, 0.3),
        "Education": (3, 0.25),
    }
    shocked_shares = index_by_key(
        exposure_df.filter("is_shocked AND exposure_rank = 2"),
        "revenue_stream",
        "stream_share",
    )
    assert shocked_shares == {shocks.GRANTS: (0.5,), shocks.INVESTMENTS: (0.1,)}


def test_cleaning_funnel_and_coverage(spark):
    raw_filings = [
        make_filing(ein="1"),
        make_filing(ein="1"),
        make_filing(ein="1", tax_year=2017),
        make_filing(ein="2", total_revenue_cy=None),
    ]
    filings_df = make_dataframe(
        spark, [*raw_filings, make_filing(ein="3", total_expenses_cy=0.0, ntee_cd=None)]
    )
    steps = index_by_key(
        quality.cleaning_funnel(filings_df),
        "step_no",
        "row_count",
        "org_count",
        "dropped_rows",
    )
    assert steps == {
        1: (5, 3, 0),
        2: (4, 3, 1),
        3: (3, 3, 1),
        4: (2, 2, 1),
        5: (1, 1, 1),
    }
    assert index_by_key(
        quality.org_year_coverage(filings_df), "years_present", "org_count"
    ) == {1: (2,), 2: (1,)}
    coverage_by_year = index_by_key(
        quality.release_coverage(filings_df), "tax_year", "row_count", "file_coded_rate"
    )
    assert coverage_by_year == {2017: (1, 0.8), 2020: (4, 0.8)}


def test_missing_rate_at_threshold_falls_in_lower_band(spark):
    null_counts = {"employees": 1, "org_age": 4, "log_assets": 5}
    columns = (*evidence.NUMERIC_FEATURES, *quality.LABEL_THRESHOLDS)
    master_df = table(
        spark,
        **{
            name: [None if i < null_counts.get(name, 0) else 1 for i in range(20)]
            for name in columns
        },
    )
    bands = index_by_key(
        quality.missing_rates(master_df),
        "feature",
        "missing_pct",
        "band",
        "missing_rank",
    )
    assert bands == {
        "log_assets": (25, "high", 1),
        "org_age": (20, "medium", 2),
        "employees": (5, "low", 3),
    }


def test_prior_year_values_are_reconciled_with_previous_year_return(spark):
    matching_fields = {
        "tax_year": 2021,
        "total_revenue_py": 1_000_000.0,
        "net_assets_boy": 480_000.0,
    }
    later_returns = {
        "agrees": matching_fields,
        "tie": matching_fields
        | {"total_revenue_py": 1_050_000.0, "net_revenue_py": 0.0},
        "blank": matching_fields | {"total_revenue_py": None, "net_assets_boy": None},
        "skips a year": {"tax_year": 2022},
    }
    master_df = scored(
        spark,
        *(
            make_filing(ein=ein, **overrides)
            for ein in later_returns
            for overrides in ({}, later_returns[ein])
        ),
    )
    assert sorted(quality.prior_year_reconciliation(master_df).collect()) == [
        ("agrees", 2021, 2, 0, None, None, None),
        ("blank", 2021, 0, 0, None, None, None),
        ("tie", 2021, 3, 2, "net_revenue", 0, 50_000),
    ]


def test_map_view_zone_counts_require_more_than_50_returns(spark):
    returns = [
        make_filing(state=state, net_assets_eoy=-1.0)
        for state in ["NY"] * 50 + ["TX"] * 51
    ]
    saved_views = [
        {"view_id": i, "page": "map", "state": state}
        for i, state in enumerate(["NY", "TX", "ZZ"])
    ]
    insights_df = brand_map.brand_map_insights(
        scored(spark, *returns), make_dataframe(spark, saved_views, "saved_views")
    )
    assert index_by_key(insights_df, "view_id", "row_count", "critical_rows") == {
        0: (50, None),
        1: (51, 51),
        2: (0, None),
    }


def test_small_peer_groups_share_fallback_group(spark):
    """The fallback group has 1, 1, 1, 1 and 11 months of reserves: a mean of 3, and a z-score of 1.79 for the 11."""
    small_group_returns = [
        make_filing(state=state, net_assets_eoy=80_000.0)
        for state in ("NY", "NY", "NY", "ny")
    ]
    master_df = scored(
        spark,
        *small_group_returns,
        make_filing(state=None, net_assets_eoy=880_000.0),
        *(make_filing() for _ in range(5)),
    )
    finder_df = materialize(peers.peer_group_finder(peers.with_peer_groups(master_df)))
    columns = (
        "choice_rows",
        "is_fallback",
        "median_value",
        "outlier_count",
        "above_rows",
        "below_rows",
    )
    assert index_by_key(
        finder_df.filter("metric = 'reserve_months'"), "state", *columns
    ) == {
        "CA": (5, False, 6, 0, 0, 0),
        "NY": (3, True, 1, 1, 1, 0),
        "ny": (1, True, 1, 1, 1, 0),
        None: (1, True, 1, 1, 1, 0),
    }
    assert index_by_key(finder_df, "metric", "value_count", "q1", "above_rows")[
        "fundraising_ratio"
    ] == (0, None, 0)


def test_gems_are_ranked_for_each_range_of_observed_size_categories(spark):
    gems_df = table(
        spark,
        views.SIZE_LIST_COLUMNS,
        ein=["a", "b", "c"],
        state=["CA", "CA", "NY"],
        sector=["Arts"] * 3,
        size_category=["<500K", "10M-50M", "1M-5M"],
        impact_score=[80, 90, 85],
        donation_to_stabilize=[0.0] * 3,
    )
    saved_views = [
        {"view_id": 1, "state": "CA"},
        {"view_id": 2, "size_category": "1M-5M"},
        {"view_id": 3, "state": "ZZ"},
    ]
    rankings_df = views.gems_by_size(
        gems_df,
        make_dataframe(
            spark, [view | {"page": "gems"} for view in saved_views], "saved_views"
        ),
    )
    assert set(
        rankings_df.select(
            "view_id", "min_size", "max_size", "list_rank", "match_count", "ein"
        ).collect()
    ) == {
        (1, "<500K", "<500K", 1, 1, "a"),
        (1, "<500K", "1M-5M", 1, 1, "a"),
        (1, "<500K", "10M-50M", 1, 2, "b"),
        (1, "<500K", "10M-50M", 2, 2, "a"),
        (1, "1M-5M", "10M-50M", 1, 1, "b"),
        (1, "10M-50M", "10M-50M", 1, 1, "b"),
        (2, "1M-5M", "1M-5M", 1, 1, "c"),
    }


def test_change_report_detects_added_replaced_removed_and_shifted_returns(spark):
    """Adding a fifth Texas return gives that state its own peer group."""
    unchanged_returns = [
        *(make_filing(ein=f"texan {i}", state="TX") for i in range(4)),
        make_filing(ein="same", ntee_cd="X"),
    ]
    before_df = scored(
        spark,
        *unchanged_returns,
        make_filing(ein="gone", ntee_cd="X"),
        make_filing(ein="amended", ntee_cd="X"),
    )
    after_df = scored(
        spark,
        *unchanged_returns,
        make_filing(ein="new", state="TX"),
        make_filing(ein="amended", net_revenue_cy=-500_000.0),
    )
    report_df = changes.change_report(before_df, after_df)
    columns = (
        "change_kind",
        "at_risk_before",
        "at_risk_after",
        "is_gem_before",
        "peer_group_after",
    )
    assert index_by_key(report_df, "ein", *columns) == {
        **{
            f"texan {i}": ("shifted", 0, 0, False, "Education_500K-1M_TX")
            for i in range(4)
        },
        "new": ("added", None, 0, None, "Education_500K-1M_TX"),
        "gone": ("removed", 0, None, False, None),
        "amended": ("replaced", 0, 1, False, "Education_500K-1M"),
    }
