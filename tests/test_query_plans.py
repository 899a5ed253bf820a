"""Tests for physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from ballast.operators import joins
from ballast.operators.joins import broadcast_if_small
from ballast.operators.quantiles import MEDIAN, exact_quantiles
from ballast.operators.ranks import percentile_ranks
from ballast.queries.catalogue import QUERIES
from tests.limits import tight_limits


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_query_prunes_columns_pushes_filters_and_deduplicates_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["growth_rates"](spark, small_data))
    assert "mission" not in re.search(r"ReadSchema: .*", plan).group()
    assert (
        "GreaterThanOrEqual(tax_year,2018)"
        in re.search(r"PushedFilters: .*", plan).group()
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "recovery_timeline",
        "shock_impact_sweep",
        "status_transitions",
        "cleaning_funnel",
        "approx_org_counts",
    ],
)
def test_query_computes_all_variants_in_single_scan(spark, small_data, plan_of, name):
    assert plan_of(QUERIES[name](spark, small_data)).count("ReadSchema:") == 1


@pytest.mark.parametrize(
    "name",
    [
        "impact_scores",
        "peer_radar",
        "revenue_ecdf",
        "stratified_split",
        "filter_options",
        "explorer_watchlist",
    ],
)
def test_ranking_queries_stay_distributed_and_avoid_python_udfs(
    spark, small_data, plan_of, name
):
    with tight_limits(spark, task_rows=100):
        plan = plan_of(QUERIES[name](spark, small_data))
    assert not re.search("SinglePartition|Broadcast|CartesianProduct|EvalPython", plan)


def test_broadcast_respects_row_limit(spark, plan_of):
    with tight_limits(spark, task_rows=100, broadcast_rows=10):
        assert "BroadcastHashJoin" in plan_of(
            spark.range(99).join(broadcast_if_small(spark.range(10)), "id")
        )
        assert "Broadcast" not in plan_of(
            spark.range(99).join(broadcast_if_small(spark.range(11)), "id")
        )


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    for length, expected in ((100, True), (400, False)):
        assert (
            joins.fits_broadcast(
                spark.range(3).withColumn("note", struct(lit("x" * length)))
            )
            == expected
        )


def test_quantile_sketches_do_not_coalesce_upstream_partitions(
    spark, small_data, plan_of
):
    assert "Coalesce" not in plan_of(
        QUERIES["approx_metric_quantiles"](spark, small_data)
    )


def test_feature_pairs_are_partially_aggregated_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["feature_correlations"](spark, small_data))
    operators = re.findall(r"\(\d+\) (Generate|HashAggregate|Exchange)", plan)
    assert operators[-4:] == ["Generate", "HashAggregate", "Exchange", "HashAggregate"]


def test_ranking_above_broadcast_limit_shuffles_by_slice_once_excluding_hot_value(
    spark, plan_of
):
    df = spark.range(3_000).withColumn(
        "x", when(col("id") % 3 == 0, 0.5).otherwise(col("id"))
    )
    with tight_limits(spark, task_rows=100, broadcast_rows=40):
        ranked_df = percentile_ranks(df, {"rank": "x"}, ["id"])
        plan = plan_of(ranked_df)
        ranks = dict(ranked_df.select("id", "rank").collect())
    slice_exchanges = re.findall(
        r"\((\d+)\) Exchange\nInput .*value#.*\nArguments: hashpartitioning\(.*part_0",
        plan,
    )
    exchanges_after_anti_join = re.findall(
        r"Exchange \((\d+)\)\n.*Project.*\n.*BroadcastHashJoin LeftAnti", plan
    )
    assert (
        "SortMergeJoin Inner" in plan
        and len(slice_exchanges) == 1
        and slice_exchanges == exchanges_after_anti_join
    )
    assert (ranks[0], ranks[1], ranks[2_999]) == (500.5 / 3_000, 1_001 / 3_000, 1)


def test_small_group_quantiles_keep_partition_size_bounded(spark):
    for row_count in (1_000, 4_000):
        df = spark.range(row_count * spark.sparkContext.defaultParallelism)
        df = df.selectExpr("id DIV 4 AS group", "id % 4 AS x", "3 - id % 4 AS y")
        with tight_limits(spark, task_rows=1_000):
            medians = exact_quantiles(df, ["x", "y"], MEDIAN, ["group"]).withColumn(
                "task", spark_partition_id()
            )
            medians = medians.toArrow().to_pandas()
        assert medians.groupby("task").value_count.sum().max() <= 2_000
        assert (
            medians.median_value == 1.5
        ).all() and medians.value_count.sum() == 2 * df.count()
