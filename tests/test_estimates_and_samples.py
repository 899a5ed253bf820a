"""Tests that approximate and sampled query results stay within their error bounds."""

import numpy as np
import pytest

from ballast.analysis import brand_map, views
from ballast.queries import dashboard, data_quality, inputs
from ballast.queries.catalogue import load_equivalent_sql
from ballast.schema import KEY
from tests.comparison import run_sql
from tests.made_up import make_dirty_filings, write_data_folder

REFERENCE_SQL = load_equivalent_sql()


@pytest.fixture(scope="module", params=["usual", "odd"])
def data_dir(request, large_data, tmp_path_factory):
    if request.param == "usual":
        return large_data
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_dirty_filings(2_000))


def compute_exact_result(query_name, data_dir):
    return run_sql(REFERENCE_SQL[query_name], data_dir).to_pandas()


def is_within_rank_error(values, estimate, quantile, relative_error):
    size = len(values)
    return (values < estimate).sum() <= (quantile + relative_error) * size + 1 and (
        (values <= estimate).sum() >= (quantile - relative_error) * size - 1
    )


def test_approx_org_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT group_kind, group_name, count(*) AS row_count, count(DISTINCT ein) AS org_count
        FROM (SELECT ein, release_file, tax_year::VARCHAR AS tax_year, state, 'all' AS "all" FROM filings)
        UNPIVOT (group_name FOR group_kind IN (release_file, tax_year, state, "all"))
        GROUP BY ALL"""
    exact_counts = run_sql(query, data_dir).to_pandas()
    approx_counts = (
        data_quality.approx_org_counts(spark, data_dir).toArrow().to_pandas()
    )
    joined = exact_counts.merge(approx_counts)
    assert len(joined) == len(exact_counts) == len(approx_counts)
    assert (
        (joined.org_estimate - joined.org_count).abs()
        <= np.maximum(2, 0.05 * joined.org_count)
    ).all()


@pytest.mark.parametrize(
    ("draw", "list_all", "size", "traits"),
    [
        (
            dashboard.explorer_sample,
            views.explorer_watchlist,
            5_000,
            ["tax_year", "state"],
        ),
        (dashboard.brand_map_sample, brand_map.brand_map_table, 8_000, ["tier"]),
    ],
)
def test_view_samples_have_expected_size_and_distribution(
    spark, data_dir, draw, list_all, size, traits
):
    scored_df = inputs.stage_scored_master(spark, data_dir, "*")
    views_df = inputs.table(spark, data_dir, "saved_views")
    matches = (
        list_all(scored_df, views_df, length=scored_df.count()).toArrow().to_pandas()
    )
    samples = draw(spark, data_dir).toArrow().to_pandas()
    assert not samples.duplicated(["view_id", *KEY]).any()
    assert len(samples.merge(matches)) == len(samples)
    for view_id, population in matches.groupby("view_id"):
        sample = samples[samples.view_id == view_id]
        assert len(sample) == min(size, len(population))
        for column in traits:
            actual, expected = (
                pdf[column].value_counts(normalize=True) for pdf in (sample, population)
            )
            assert (actual.sub(expected, fill_value=0).abs() <= 0.04).all()
