"""Tests that streaming jobs process each input exactly once, even when restarted after a mid-batch failure."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from ballast.sources import releases
from ballast.sources.warehouse import Warehouse
from ballast.streaming import catch_up, returns
from ballast.streaming.releases import load_releases, loaded_records
from tests.comparison import collect_column
from tests.made_up import make_filing, make_dataframe, write_lines


@pytest.fixture
def fail_then_resume(monkeypatch):
    """Return a runner that fails a job after its first commit, before it checkpoints progress, then restarts it."""
    original_commit = Warehouse.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up outage")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(Warehouse, "commit", commit_then_fail)
            catch_up(job)
        catch_up(job)

    return run


def test_release_files_load_exactly_once_regardless_of_modification_time(
    warehouse, tmp_path, fail_then_resume
):
    input_dir = tmp_path / "watched"
    write_lines(input_dir / "1_990.csv", ["EIN,City", "1,A", "1,A"])
    write_lines(input_dir / "draft.csv", ["EIN,City", "9,Z"])
    catch_up(load_releases(warehouse, str(input_dir)))
    write_lines(
        input_dir / "2_990.csv", ["Extra,City,EIN", "x,B,2", "x,too,many,fields"]
    )
    os.utime(input_dir / "2_990.csv", (0, 0))
    fail_then_resume(load_releases(warehouse, str(input_dir)))

    assert collect_column(
        releases.get_accepted_returns(loaded_records(warehouse)), "city"
    ) == ["A", "A", "B"]
    assert [
        row.release_file
        for row in releases.get_quarantined_records(loaded_records(warehouse)).collect()
    ] == ["2_990.csv"]


def test_stream_parses_same_name_files_separately_and_rejects_hidden_files(
    warehouse, tmp_path
):
    input_dir = tmp_path / "watched"
    write_lines(input_dir / "2025" / "x_990.csv", ["EIN,City", "1,Austin"])
    write_lines(input_dir / "2026" / "x_990.csv", ["City,EIN", "Boston,2"])
    catch_up(load_releases(warehouse, str(input_dir)))
    assert collect_column(loaded_records(warehouse), "city") == ["Austin", "Boston"]

    write_lines(input_dir / "_x_990.csv", ["EIN,City", "3,Chicago"])
    with pytest.raises(ValueError, match="_x_990.csv"):
        load_releases(warehouse, str(input_dir))


def test_scorecard_retracts_returns_superseded_by_amendments(
    spark, warehouse, tmp_path, fail_then_resume
):
    input_dir = str(tmp_path / "watched")

    def ingest_and_get_metrics(batch_name, run_job, *filings):
        make_dataframe(spark, filings).write.parquet(f"{input_dir}/{batch_name}")
        run_job(
            returns.track_scorecard(warehouse, returns.watch_returns(spark, input_dir))
        )
        scorecard = returns.live_scorecard(warehouse).collect()
        return {
            row.sector: (row.row_count, row.at_risk_rows, row.mean_score)
            for row in scorecard
        }

    original = [
        make_filing(ein="1"),
        make_filing(ein="2", net_revenue_cy=-500_000.0),
        make_filing(ein="3", ntee_cd="X"),
    ]
    assert ingest_and_get_metrics("first", catch_up, *original) == {
        "Education": (2, 1, 52.5),
        "Religion": (1, 0, 55),
    }

    amended = [
        make_filing(ein="2", ntee_cd="E", total_assets_eoy=None),
        make_filing(ein="3", total_revenue_cy=0.0),
        original[0],
    ]
    assert ingest_and_get_metrics("second", fail_then_resume, *amended) == {
        "Education": (1, 0, 55),
        "Healthcare": (1, 0, None),
    }
    assert ingest_and_get_metrics("third", catch_up, *original) == {
        "Education": (1, 0, 55),
        "Healthcare": (1, 0, None),
    }
