"""Tests for filing deduplication, cleaning, derived metrics and validation, using hand-computed edge cases."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from ballast.analysis import panel
from ballast.functions import risk
from ballast.schema import FILING_FIELDS
from tests.comparison import assert_same_rows, collect_column
from tests.made_up import make_filing, make_dataframe, make_dirty_filings

# Each case is (overrides for a valid filing, output column, expected value).
MEASURE_CASES = [
    ({"total_revenue_cy": 500_000.0}, "size_category", "<500K"),
    ({"total_revenue_cy": 500_000.01}, "size_category", "500K-1M"),
    ({"total_revenue_cy": 50_000_000.0}, "size_category", "10M-50M"),
    ({"total_revenue_cy": 50_000_000.01}, "size_category", "50M+"),
    ({"ntee_cd": " \td1 "}, "sector", "Environment & Animals"),
    ({"ntee_cd": "9Z"}, "ntee_group", "9"),
    ({"ntee_cd": " \N{NO-BREAK SPACE}"}, "ntee_group", None),
    ({"ntee_cd": "9Z", "mission": "Heart HOSPITAL"}, "sector", "Healthcare"),
    (
        {"ntee_cd": None, "mission": "We start gardens"},
        "sector",
        "Arts, Culture & Humanities",
    ),
    ({"ntee_cd": None, "mission": "x\n" * 20_000 + "worship"}, "sector", "Religion"),
    ({"ntee_cd": None, "mission": None}, "sector", "Human Services"),
    ({"formation_yr": 2025}, "org_age", 0),
    ({"formation_yr": None}, "org_age", None),
    ({"net_assets_eoy": 50.0, "net_assets_boy": -100.0}, "net_asset_growth", 1.5),
    ({"total_revenue_py": 0.0}, "revenue_growth", None),
    ({"total_revenue_py": 1.0}, "revenue_growth", 5),
    ({"total_assets_eoy": -5.0}, "debt_ratio", None),
    ({"total_assets_eoy": -5.0}, "log_assets", 0),
    ({"net_revenue_cy": -7e6}, "surplus_margin", -2),
    ({"net_revenue_cy": math.nan}, "surplus_margin", None),
    ({"net_assets_eoy": math.inf}, "reserve_months", None),
    ({"government_grants_amt": None}, "gov_grant_share", 0),
    ({"employees": 50_000.0}, "employees", 50_000),
    ({"employees": 50_001.0}, "employees", None),
    ({"employees": -3.0}, "employees", 0),
    ({"employees": -3.0}, "revenue_per_employee", None),
    ({"volunteers": None}, "volunteers", None),
    ({"net_revenue_cy": -100_000.0}, "at_risk", 0),
    ({"net_revenue_cy": -100_001.0}, "at_risk", 1),
    (
        {"net_revenue_cy": None, "net_assets_eoy": None, "total_revenue_py": None},
        "at_risk",
        0,
    ),
    (
        {"net_revenue_cy": None, "net_assets_eoy": 79_999.0, "net_assets_boy": None},
        "at_risk",
        1,
    ),
    ({}, "resilience_score", 55),
    ({"net_revenue_cy": 52_500.0}, "resilience_score", 55.2),
    ({"net_revenue_cy": 57_500.0}, "resilience_score", 55.8),
    ({"total_liabilities_eoy": None}, "resilience_score", None),
]


@pytest.fixture(scope="module")
def measured(spark):
    filings_df = make_dataframe(
        spark, [make_filing(**overrides) for overrides, _, _ in MEASURE_CASES]
    )
    return panel.with_risk(panel.build_master(filings_df)).orderBy("ein").collect()


@pytest.mark.parametrize(
    "case_no", range(len(MEASURE_CASES)), ids=[column for _, column, _ in MEASURE_CASES]
)
def test_derived_column_has_expected_value(measured, case_no):
    _, column, expected = MEASURE_CASES[case_no]
    assert measured[case_no][column] == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (risk.health_label, ["At Risk", "At Risk", "Moderate", "Strong", "Strong"]),
        (risk.explorer_tier, [None, "At Risk", "Moderate", "Strong", "Strong"]),
        (risk.map_tier, [None, "At Risk", "At Risk", "Watch", "Stable"]),
        (
            risk.histogram_tier,
            [None, None, "At Risk (0-40)", "Moderate (40-70)", "Strong (70-100)"],
        ),
    ],
)
def test_tier_boundaries(spark, rule, expected):
    scores_df = spark.range(1).select(
        explode(lit([None, 0.0, 40.0, 70.0, 70.1])).alias("resilience_score")
    )
    assert (
        collect_column(
            scores_df.withColumn("tier", rule()), "tier", order="resilience_score"
        )
        == expected
    )


def test_deduplication_keeps_latest_by_period_then_source_file_then_release(spark):
    earlier_period_end = date(2020, 6, 30)
    filings = [
        make_filing(ein="1", city="winner"),
        make_filing(ein="1", tax_period_end=earlier_period_end),
        make_filing(ein="1", tax_period_end=None),
        make_filing(ein="2", source_file="b", release_file="1", city="winner"),
        make_filing(ein="2", source_file="a", release_file="2"),
        make_filing(ein="3", source_file="a", release_file="2", city="winner"),
        make_filing(ein="3", source_file="a", release_file="1"),
    ]
    assert (
        collect_column(panel.build_master(make_dataframe(spark, filings)), "city")
        == ["winner"] * 3
    )
    latest_df = panel.latest_with_counts(make_dataframe(spark, filings))
    assert collect_column(latest_df, "city") == ["winner"] * 3
    assert collect_column(latest_df, "version_count") == [3, 2, 2]


def test_invalid_amendment_excludes_filing_from_master(spark):
    assert panel.build_master(
        make_dataframe(
            spark, [make_filing(ein="1"), make_filing(ein="1", total_expenses_cy=-1.0)]
        )
    ).isEmpty()


def test_panel_year_range_is_configurable(spark):
    filings_df = make_dataframe(
        spark, [make_filing(tax_year=year) for year in (None, 2017, 2018, 2024, 2025)]
    )
    assert collect_column(panel.build_master(filings_df), "tax_year") == [2018, 2024]
    assert collect_column(
        panel.build_master(filings_df, panel.YearRange(2024, 2030)), "tax_year"
    ) == [2024, 2025]


def test_build_master_is_idempotent_and_ignores_order_and_duplicates(spark):
    filings = make_dirty_filings(300)
    master_df = panel.build_master(make_dataframe(spark, filings))
    assert_same_rows(
        panel.build_master(make_dataframe(spark, filings[::-1] * 2)), master_df
    )
    assert_same_rows(panel.build_master(master_df.select(*FILING_FIELDS)), master_df)


def test_tie_breaking_is_independent_of_input_order(spark):
    tied = [make_filing(ein="1", source_file=None, city=f"Town {i}") for i in range(9)]
    forward_df, reversed_df = (
        panel.build_master(make_dataframe(spark, rows), break_ties=True)
        for rows in (tied, tied[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
