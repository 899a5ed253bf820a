"""Tests for the temporary Spark settings that speed up large rebuilds."""

from ballast.plans import rebuild
from ballast.session import RUNTIME_SETTINGS
from ballast.sources.warehouse import Warehouse
from tests.limits import settings
from tests.made_up import make_filing, make_dataframe


def test_rebuild_applies_runtime_settings_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "123")
    original_conf = session.conf.getAll
    monkeypatch.setattr(
        rebuild,
        "store_master",
        lambda warehouse, filings_df, years, break_ties: filings_df,
    )
    monkeypatch.setattr(rebuild, "analyse", lambda *args: session.conf.getAll)
    rebuild_conf = rebuild.rebuild(
        Warehouse(session, str(tmp_path / "out")),
        str(tmp_path),
        make_dataframe(session, [make_filing()]),
    )
    assert rebuild_conf == RUNTIME_SETTINGS | original_conf
    assert session.conf.getAll == original_conf
