"""Tests for table publishing, intermediate storage and session settings."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from ballast.queries.catalogue import QUERIES
from ballast.session import (
    INITIAL_PARTITIONS_KEY,
    RUNTIME_SETTINGS,
    overriding,
    scale_shuffle_partitions,
    apply_runtime_settings,
)
from ballast.sources import files, scratch


def test_republishing_replaces_table(spark, warehouse):
    first_version_df = warehouse.publish("numbers", spark.range(5))
    warehouse.publish("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2
    assert first_version_df.count() == 5
    assert warehouse.superseded("numbers") == [warehouse.version("numbers", 1).path]


def test_read_ignores_uncommitted_writes(spark, warehouse):
    warehouse.publish("numbers", spark.range(5))
    spark.range(1).write.parquet(warehouse.draft("numbers").path)
    assert warehouse.read("numbers").count() == 5
    warehouse.publish("numbers", spark.range(3))
    assert warehouse.read("numbers").count() == 3


def test_appended_table_is_read_from_latest_manifest_only(
    spark, warehouse, monkeypatch
):
    for i in range(4):
        warehouse.append("numbers", spark.range(i, i + 1))
        if i % 2:
            spark.range(90, 99).write.parquet(warehouse.draft("numbers").path)
    read_text_spy = Mock(wraps=files.read_text)
    monkeypatch.setattr(files, "read_text", read_text_spy)
    assert sorted(row.id for row in warehouse.read("numbers").collect()) == [0, 1, 2, 3]
    assert read_text_spy.call_count == 1
    assert [path.rpartition("/")[2] for path in warehouse.superseded("numbers")] == [
        "v000003"
    ]


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    empty_df = spark.range(0).selectExpr("int(id) AS year", "id")
    warehouse.publish("nothing", empty_df, partition_by=["year"])
    assert warehouse.read("nothing").dtypes == empty_df.dtypes


def test_published_amounts_compress_better_than_with_default_codec(
    spark, warehouse, tmp_path
):
    amounts_df = spark.range(50_000, numPartitions=1).selectExpr(
        "rint(exp(rand(1) * 14)) AS amount"
    )
    amounts_df.write.option("parquet.enable.dictionary", "false").parquet(
        str(tmp_path / "default")
    )
    warehouse.publish("amounts", amounts_df)
    folders = (warehouse.current("amounts").path, str(tmp_path / "default"))
    published_bytes, default_bytes = (
        files.size_in_bytes(spark, folder) for folder in folders
    )
    assert published_bytes < 0.9 * default_bytes


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR)
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(cluster_session)


def test_runtime_settings_preserve_user_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "123")
    settings = {
        key: apply_runtime_settings(session).conf.get(key) for key in RUNTIME_SETTINGS
    }
    assert settings == RUNTIME_SETTINGS | {"spark.sql.codegen.hugeMethodLimit": "123"}


def test_query_does_not_modify_session_settings(spark, small_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert QUERIES["sector_scorecard"](session, small_data).count()
    assert (
        session.conf.getAll == original_conf
        and not original_conf.keys() & RUNTIME_SETTINGS.keys()
    )


def test_overridden_settings_are_restored_after_exception(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), overriding(
        session, {"spark.sql.shuffle.partitions": "3", INITIAL_PARTITIONS_KEY: "5"}
    ):
        assert session.conf.get(INITIAL_PARTITIONS_KEY) == "5"
        raise KeyError("made-up failure")
    assert session.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ballast.session.INPUT_BYTES_PER_PARTITION", 10)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    for bytes_per_core, expected_partitions in [
        (5, None),
        (505, str(50 * cores)),
        (200, str(50 * cores)),
    ]:
        (tmp_path / "input").write_bytes(bytes(bytes_per_core * cores))
        scale_shuffle_partitions(session, str(tmp_path), str(tmp_path / "missing"))
        assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == expected_partitions
