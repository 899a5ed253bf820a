"""End-to-end tests for jobs run through the CLI."""

import pandas as pd
import pyarrow as pa
import pytest
from ballast.cli import main
from ballast.plans import reports
from ballast.queries.catalogue import load_equivalent_sql
from ballast.schema import FILING_FIELDS
from ballast.streaming.returns import live_scorecard
from tests.comparison import run_sql
from tests.made_up import make_arrow_table, make_filing, make_dataframe

REFERENCE_SQL = load_equivalent_sql()
DELIVERED_FILINGS = [
    make_filing(ein=f"new-{i}", release_file="2026_1_990.csv") for i in range(3)
]


def run(warehouse, *args):
    main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture(scope="module")
def expected(small_data):
    """Return a function that runs a reference query on the union of existing and newly delivered filings."""
    all_filings = pa.concat_tables(
        [
            run_sql("SELECT * FROM filings", small_data),
            make_arrow_table(DELIVERED_FILINGS, FILING_FIELDS),
        ]
    )
    return lambda name: run_sql(REFERENCE_SQL[name], small_data, filings=all_filings)


def test_watch_processes_available_files(spark, warehouse, tmp_path):
    make_dataframe(spark, [make_filing(), make_filing()]).write.parquet(
        str(tmp_path / "returns")
    )
    run(warehouse, "watch", tmp_path / "returns", "--table", "live_scorecard")
    assert live_scorecard(warehouse).first().row_count == 2


def test_rebuild_raises_on_missing_input(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(warehouse, "rebuild", tmp_path)
