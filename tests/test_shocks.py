"""Tests for the effect of funding shocks on individual returns."""

import operator
import random
from itertools import accumulate

import pytest

from ballast.analysis import panel, shocks, stress
from tests.comparison import assert_same_rows, collect_column
from tests.made_up import make_filing, make_dataframe

NO_SHOCK = {"none": {}}


def build_master_df(spark, returns):
    return panel.build_master(make_dataframe(spark, returns))


def years_to_recover(revenue, expenses):
    """Find by brute force the first year in which the cumulative surplus covers the deficit."""
    _, *revenues = accumulate([revenue, *[1.05] * 19], operator.mul)
    cumulative_surpluses = accumulate(
        (max(annual_revenue - expenses, 0) for annual_revenue in revenues), initial=0
    )
    return next(
        (
            year
            for year, total in enumerate(cumulative_surpluses)
            if total >= expenses - revenue
        ),
        None,
    )


def test_recession_reduces_all_revenue_streams_and_skips_nulls(spark):
    streams = {
        shocks.GRANTS: 100.0,
        shocks.GOVERNMENT: 40.0,
        shocks.PROGRAMS: None,
        shocks.INVESTMENTS: 10.0,
    }
    shocked_df = shocks.apply_shock(
        build_master_df(spark, [make_filing(**streams)]),
        shocks.SCENARIOS[shocks.RECESSION],
        lost="loss",
    )
    assert collect_column(shocked_df, "lost") == [30]


def test_status_at_months_to_insolvency_boundaries(spark):
    finances = [
        (100.0, None),
        (88.0, 13.0),
        (88.0, 12.0),
        (88.0, 3.0),
        (88.0, -5.0),
        (88.0, None),
        (88.0, 1e6),
    ]
    returns = [
        make_filing(
            total_revenue_cy=revenue, total_expenses_cy=100.0, net_assets_eoy=assets
        )
        for revenue, assets in finances
    ]
    results_df = shocks.stress_test(build_master_df(spark, returns), NO_SHOCK)
    expected = [
        "surviving",
        "stressed",
        "at_risk",
        "critical",
        "critical",
        "critical",
        "stressed",
    ]
    assert collect_column(results_df, "months_to_insolvency") == [
        120,
        13,
        12,
        3,
        0,
        None,
        120,
    ]
    assert collect_column(results_df, "status") == [
        shocks.STATUSES[name] for name in expected
    ]


def test_total_revenue_loss_gives_null_margin_and_recovery_years(spark):
    total_loss_scenario = {"all": dict.fromkeys(shocks.STREAM_SHARES, 0)}
    result = shocks.stress_test(
        build_master_df(spark, [make_filing()]), total_loss_scenario
    ).first()
    assert (result.shocked_revenue, result.shocked_margin, result.recovery_years) == (
        0,
        None,
        None,
    )


def test_rejects_shocks_to_non_revenue_columns(spark):
    with pytest.raises(ValueError, match="salaries_cy"):
        shocks.stress_test(
            build_master_df(spark, [make_filing()]), {"typo": {"salaries_cy": 0.5}}
        )


def test_custom_shock_impact_is_independent_of_scan_count(spark, monkeypatch):
    master_df = build_master_df(
        spark, [make_filing(), make_filing(net_assets_eoy=1_000.0)]
    )
    scenarios = [
        {"scenario_id": i, "revenue_stream": shocks.GRANTS, "drop_pct": 20 * i}
        for i in range(5)
    ]
    settings_df = make_dataframe(spark, scenarios, "shock_settings")
    single_scan_df = stress.custom_shock_impact(master_df, settings_df)
    monkeypatch.setattr(stress, "SCENARIOS_PER_SCAN", 2)
    assert_same_rows(stress.custom_shock_impact(master_df, settings_df), single_scan_df)
    assert_same_rows(
        stress.custom_shock_impact(master_df, settings_df.limit(0)),
        single_scan_df.limit(0),
    )
