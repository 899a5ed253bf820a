"""Tests comparing the generic operators with pandas on skewed groups with ties, nulls and extreme values."""

from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from ballast.operators.distributions import histograms, quantile_bins
from ballast.operators.frames import unpivot_metrics_by_index, unpivot_metrics
from ballast.operators.joins import fan_out_join, skew_join_groups, anti_join_keys
from ballast.operators.quantiles import exact_quantiles, collect_quantiles
from ballast.operators.ranks import number_rows, percentile_ranks, running_total
from ballast.operators.selection import top_n_per_group, sample_rows
from ballast.operators.slices import slice_by_value
from ballast.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_column
from tests.limits import tight_limits

NUM_ROWS = 3_000
TASK_ROWS = 40
TASK_ID_EXPR = "spark_partition_id() AS task"
METRICS = ["spread", "tied", "crowded", "constant", "missing"]


@pytest.fixture(scope="module")
def table():
    """Build a skewed pandas DataFrame with about half of the rows in one group.

    Values in `crowded` are too tightly clustered to split in a single slicing pass.
    """
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "id": np.arange(NUM_ROWS),
            "group": [
                *rng.choice(["hot", "hot", "hot", "a", "b", "c"], NUM_ROWS - 1),
                "alone",
            ],
            "spread": rng.choice([1, 1, -1, np.nan], NUM_ROWS)
            * rng.lognormal(0, 9, NUM_ROWS),
            "tied": rng.choice([0.0, 0.0, -0.0, 0.1, 0.1, 7.0, np.nan], NUM_ROWS),
            "crowded": [1e300, -1e300, *(1e15 + rng.integers(0, 500, NUM_ROWS - 2))],
            "constant": 0.1,
            "missing": np.nan,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(pa.Table.from_pandas(table)))


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request, spark):
    with (
        tight_limits(spark, TASK_ROWS)
        if request.param == "sliced groups"
        else nullcontext()
    ):
        yield


def make_numeric_df(spark, *values):
    return spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))


def index_by_id(df):
    return df.toArrow().to_pandas().set_index("id").sort_index()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_exact_quantiles(rows, table, either_way, by):
    quantiles = {
        f"at_{per_mille}": per_mille for per_mille in (0, 10, 250, 500, 995, 1000)
    }
    actual = exact_quantiles(rows, METRICS, quantiles, by).collect()
    assert len(actual) == len(METRICS) * (table.group.nunique() if by else 1)
    for row in actual:
        values = (table[table.group == row.group] if by else table)[row.metric].dropna()
        expected = [
            values.quantile(per_mille / 1000) for per_mille in quantiles.values()
        ]
        assert row.value_count == len(values)
        np.testing.assert_allclose(
            np.array([row[name] for name in quantiles], float), expected, rtol=1e-9
        )


def test_quantiles_use_linear_interpolation(spark):
    assert collect_quantiles(make_numeric_df(spark, 1, 2, 3, 10), ["x"], {"q": 800})[
        "x"
    ].q == pytest.approx(5.8)


@pytest.mark.parametrize("by", [[], ["group"]])
def test_percentile_ranks(rows, table, either_way, by):
    ranked = index_by_id(
        percentile_ranks(
            rows, {f"{metric}_rank": metric for metric in METRICS}, ["id"], by
        )
    )
    expected = (table.groupby(by) if by else table)[METRICS].rank(pct=True)
    np.testing.assert_array_equal(
        ranked[[f"{metric}_rank" for metric in METRICS]], expected
    )


def test_small_group_ranking_keeps_partition_size_bounded(spark):
    for row_count in (1_000, 4_000):
        df = spark.range(row_count * spark.sparkContext.defaultParallelism).selectExpr(
            "id", "id DIV 4 AS group"
        )
        with tight_limits(spark, task_rows=1_000):
            ranked = index_by_id(
                percentile_ranks(
                    df, {"a": "id", "b": "group"}, ["id"], ["group"]
                ).selectExpr("*", TASK_ID_EXPR)
            )
        assert ranked.task.value_counts().max() <= 1_000
        np.testing.assert_array_equal(ranked.a, (ranked.index % 4 + 1) / 4)


def test_slices_fit_task_limit_or_have_one_distinct_value(spark, rows, table):
    with tight_limits(spark, TASK_ROWS):
        slices = slice_by_value(
            unpivot_metrics_by_index(rows, METRICS, []), ["metric_no"]
        ).slices.collect()
    assert all(row.size <= TASK_ROWS or row.low == row.high for row in slices)
    for row in filter(lambda row: row.size, slices):
        values = table[METRICS[row.metric_no]]
        assert (row.before, row.size) == (
            (values < row.low).sum(),
            values.between(row.low, row.high).sum(),
        )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_and_running_totals(rows, table, either_way, by):
    order_cols = [desc_nulls_last("tied"), "id"]
    sorted_pdf = table.assign(everything=0).sort_values(
        ["tied", "id"], ascending=[False, True]
    )
    groups = sorted_pdf.groupby(by or "everything").id

    numbered = index_by_id(number_rows(rows, order_cols, "place", by))
    assert numbered.place.tolist() == (groups.cumcount() + 1).sort_index().tolist()
    assert (
        numbered.group_size.tolist() == groups.transform("size").sort_index().tolist()
    )

    totals = index_by_id(running_total(rows, order_cols, "id", "so_far", by))
    assert totals.so_far.tolist() == groups.cumsum().sort_index().tolist()
    assert totals.group_total.tolist() == groups.transform("sum").sort_index().tolist()


def test_top_n_per_group(rows, table, either_way):
    top_rows = (
        top_n_per_group(rows, ["group"], ["crowded", "id"], 25)
        .orderBy("group", "list_rank")
        .collect()
    )
    expected = table.sort_values(["group", "crowded", "id"]).groupby("group").head(25)
    assert [row.id for row in top_rows] == expected.id.tolist()


def test_fan_out_join_returns_all_matches_and_distributes_hot_key(
    spark, rows, table, either_way
):
    items_pdf = pd.DataFrame(
        {"group": ["hot", "hot", "hot", "a", "unasked"], "item": [1, 2, 3, 1, 1]}
    )
    requests_df = rows.select("id", "group").repartition(8, "id")
    joined = fan_out_join(
        requests_df, spark.createDataFrame(pa.Table.from_pandas(items_pdf)), "group", 3
    )
    joined = joined.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    expected = table.merge(items_pdf)
    assert sorted(joined[["id", "item"]].values.tolist()) == sorted(
        expected[["id", "item"]].values.tolist()
    )
    assert joined.task.value_counts(normalize=True).max() < 1 / 3


def test_skew_join_matches_groups_and_distributes_hot_key(spark, rows, table):
    counts_df = rows.where(col("group") != "a").groupBy("group").count()
    with tight_limits(spark, TASK_ROWS, broadcast_rows=3):
        joined = index_by_id(
            skew_join_groups(
                rows, counts_df, ["group"], "count", col("id"), "left"
            ).selectExpr("*", TASK_ID_EXPR)
        )
    expected_counts = (
        table.groupby("group").id.transform("size").mask(table.group == "a")
    )
    np.testing.assert_array_equal(joined["count"], expected_counts)
    assert joined[joined.group == "hot"].task.value_counts(normalize=True).max() < 1 / 3


@pytest.mark.parametrize("broadcast_rows", [0, 20, 1_000])
def test_anti_join_excludes_matching_keys(spark, rows, table, broadcast_rows):
    with tight_limits(spark, TASK_ROWS, broadcast_rows):
        unmatched = index_by_id(
            anti_join_keys(rows, rows.where(col("id") % 7 == 0).select("id", "group"))
        )
    assert unmatched.index.tolist() == table.id[table.id % 7 > 0].tolist()


def test_sample_has_exact_size_and_depends_only_on_keys_and_seed(rows, table):
    sample_df = sample_rows(rows, ["group"], ["id"], 100)
    group_sizes = table.group.value_counts()
    assert (
        index_by_id(sample_df).group.value_counts().to_dict()
        == group_sizes.clip(upper=100).to_dict()
    )
    assert (
        index_by_id(sample_df).groupby("group").match_count.max().to_dict()
        == group_sizes.to_dict()
    )
    assert_same_rows(
        sample_rows(rows.repartition(5, "spread"), ["group"], ["id"], 100), sample_df
    )
    assert set(
        index_by_id(sample_rows(rows, ["group"], ["id"], 100, seed=1)).index
    ) != set(index_by_id(sample_df).index)


def test_histogram_bins_include_left_edge(spark):
    edges = np.linspace(-0.7, 2.3, 71)
    values = [*edges, *np.nextafter(edges[1:], -np.inf)]
    ranges_df = spark.createDataFrame(
        pa.table({"metric": ["x"], "low": [-0.7], "high": [2.3], "bins": [70]})
    )
    counts_df = histograms(
        unpivot_metrics(make_numeric_df(spark, *values), ["x"]), ranges_df
    )
    assert (
        collect_column(counts_df, "row_count", order="bin_no")
        == np.histogram(values, edges)[0].tolist()
    )


def test_quantile_bins_keep_equal_values_together(spark):
    binned_df = quantile_bins(
        make_numeric_df(spark, 1, 1, 1, 1, 2, 3, 4, None), ["x"], 4, keep=[]
    )
    assert collect_column(binned_df, "bin_no", order="value") == [1, 1, 1, 1, 1, 2, 2]
    assert collect_column(
        quantile_bins(make_numeric_df(spark, 5, 5), ["x"], 4, keep=[]),
        "bin_high",
        order="value",
    ) == [5, 5]
