"""Tests that CSV exports match their source tables."""

import random

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from ballast.queries.catalogue import load_equivalent_sql
from ballast.schema import KEY
from ballast.sources.tables import export_csv, read_export
from tests.comparison import assert_same_rows
from tests.made_up import make_filing, make_dataframe

REFERENCE_SQL = load_equivalent_sql()


def test_csv_export_round_trips_special_characters_and_floats(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'"",\\\n\r\t\0 #0é\N{BYTE ORDER MARK}\N{GRINNING FACE}', "NA", "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3_000)]
    filings = [
        make_filing(
            ein=text, mission=text, release_file=text, employees=rng.random() ** 50
        )
        for text in texts
    ]
    df = make_dataframe(spark, [row | {"city": ""} for row in filings])
    export_csv(df, str(tmp_path / "export"))
    assert_same_rows(
        read_export(spark, str(tmp_path / "export"), df.schema),
        make_dataframe(spark, filings),
    )


def test_csv_export_writes_header_for_empty_table(spark, tmp_path):
    export_csv(make_dataframe(spark, []).select(*KEY), str(tmp_path / "export"))
    assert [path.read_text() for path in tmp_path.glob("export/*.csv")] == [
        "ein,tax_year\n"
    ]
