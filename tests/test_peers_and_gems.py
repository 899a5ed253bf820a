"""Tests for peer groups, benchmarks and lookups, using small hand-computed cases."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ballast.analysis import lookups, panel, peers
from tests.comparison import collect_column
from tests.made_up import make_filing, make_dataframe


def build_peer_groups(spark, filings, **options):
    return peers.with_peer_groups(
        panel.with_risk(panel.build_master(make_dataframe(spark, filings))), **options
    )


def test_small_peer_groups_fall_back_to_sector_and_size(spark):
    filings = [
        make_filing(state=state)
        for state in [*["CA"] * 5, *[None] * 5, "TX", "TX", "NY"]
    ]
    group_sizes = (
        build_peer_groups(spark, filings)
        .select("peer_group", "peer_count")
        .distinct()
        .collect()
    )
    assert dict(group_sizes) == {
        "Education_500K-1M_CA": 5,
        "Education_500K-1M_nan": 5,
        "Education_500K-1M": 3,
    }


def test_larger_fallback_drops_size_key_only_if_it_yields_more_peers(spark):
    state_revenues = [("TX", 1e4), ("TX", 1e6), ("TX", 1e7), ("NY", 1e7), ("OH", 1e7)]
    filings = [
        make_filing(state=state, total_revenue_cy=revenue)
        for state, revenue in state_revenues
    ]
    peers_df = build_peer_groups(spark, filings, larger_fallback=True)
    assert collect_column(peers_df, "peer_group") == [
        *["Education_TX"] * 2,
        *["Education_5M-10M"] * 3,
    ]


def test_benchmarks_handle_ties_nulls_and_zero_variance(spark):
    filings = [
        make_filing(fundraising_exp_cy=amount) for amount in (1.0, 2.0, 2.0, 10.0, None)
    ]
    rows = (
        peers.with_benchmarks(build_peer_groups(spark, filings))
        .orderBy("ein")
        .collect()
    )
    assert [row.fundraising_ratio_pctile for row in rows] == [
        0.25,
        0.625,
        0.625,
        1,
        None,
    ]
    assert {(row.debt_ratio_zscore, row.debt_ratio_flag) for row in rows} == {
        (None, "Within Norm")
    }


@pytest.mark.parametrize(
    ("others", "flag"), [(3, "Within Norm"), (4, "Above Peer Norm")]
)
def test_zscore_equal_to_threshold_is_within_norm(spark, others, flag):
    filings = [
        make_filing(fundraising_exp_cy=amount)
        for amount in [7_000.0, *[1_000.0] * others]
    ]
    assert (
        collect_column(
            peers.with_benchmarks(build_peer_groups(spark, filings)),
            "fundraising_ratio_flag",
        )[0]
        == flag
    )


def test_peer_radar_inverts_lower_is_better_metrics(spark):
    liabilities = {"B": [10.0, 20.0, 100.0, None], "E": [0.0, 0.0, 10.0]}
    filings = [
        make_filing(ntee_cd=code, total_assets_eoy=100.0, total_liabilities_eoy=amount)
        for code, amounts in liabilities.items()
        for amount in amounts
    ]
    debt_ratio_df = peers.peer_radar(build_peer_groups(spark, filings)).filter(
        col("metric") == "debt_ratio"
    )
    assert collect_column(debt_ratio_df, "spoke") == [1.5, 1, 0, 0, 1, 1, 0]


def test_lookup_prefers_ein_over_name_and_returns_latest_filing(spark):
    filings = [
        make_filing(ein="1", org_name="Fund", tax_year=2021, tax_period_end=None),
        make_filing(
            ein="1", org_name="Fund", tax_year=2019, tax_period_end=date(2019, 12, 31)
        ),
        make_filing(ein="2", org_name="Fund"),
    ]
    lookup_keys = [
        {"ein": "1", "org_name": "Other"},
        {"org_name": "Fund"},
        {"ein": "9", "org_name": "Fund"},
        {},
    ]
    lookups_df = make_dataframe(
        spark,
        [{"lookup_id": i, **key} for i, key in enumerate(lookup_keys)],
        "org_lookups",
    )
    snapshots_df = lookups.org_snapshots(
        build_peer_groups(spark, filings), lookups_df
    ).orderBy("lookup_id")
    actual = [
        tuple(row)
        for row in snapshots_df.select("match_count", "ein", "tax_year").collect()
    ]
    assert actual == [(2, "1", 2019), (3, "2", 2020), (0, None, None), (0, None, None)]
