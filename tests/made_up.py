"""Synthetic filings, release files and input datasets for tests. All organisations and figures are fictional."""

import csv
import io
import itertools
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ballast.schema import FILING_FIELDS, INPUT_TABLES, NUMBER_FIELDS, RETURN_FIELDS
from ballast.sources.tables import table_path

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_NAMES = (
    "",
    "Fund",
    "fund ",
    "Fünd",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
)
_filing_counter = itertools.count(1)


def make_arrow_table(
    records: Iterable[Mapping[str, Any]], fields: Mapping[str, str]
) -> pa.Table:
    """Build an Arrow table with the given fields, filling missing values with null."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def make_dataframe(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    table_name: str = "filings",
) -> DataFrame:
    """Build a DataFrame from records using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(records, INPUT_TABLES[table_name]))


def make_filing(**overrides: Any) -> Record:
    """Build a valid filing with a resilience score of 55, then apply any overrides.

    By default, each call uses a new EIN and a source file name that sorts after the previous one.
    """
    filing_id = next(_filing_counter)
    defaults = {
        "ein": f"{filing_id:09d}",
        "org_name": f"Made-up Fund {filing_id}",
        "state": "CA",
        "tax_year": 2020,
        "tax_period_end": date(2020, 12, 31),
        "formation_yr": 2000,
        "ntee_cd": "B42",
        "employees": 10.0,
        "volunteers": 5.0,
        "total_revenue_cy": 1_000_000.0,
        "total_revenue_py": 800_000.0,
        "contributions_grants_cy": 500_000.0,
        "program_service_rev_cy": 400_000.0,
        "investment_income_cy": 100_000.0,
        "total_expenses_cy": 960_000.0,
        "program_svc_expenses": 768_000.0,
        "net_revenue_cy": 50_000.0,
        "total_assets_eoy": 800_000.0,
        "total_liabilities_eoy": 320_000.0,
        "net_assets_eoy": 480_000.0,
        "net_assets_boy": 430_000.0,
        "source_file": f"r{filing_id:09d}.xml",
        "release_file": "2021_1_990.csv",
    }
    return dict.fromkeys(FILING_FIELDS) | defaults | overrides


def csv_record(values: Iterable[Any]) -> str:
    """Format values as a single CSV record with no line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_release_lines(
    filings: Iterable[Record], fields: Sequence[str] = tuple(RETURN_FIELDS)
) -> list[str]:
    """Return the CSV header and records of a release file, with PascalCase column names such as TotalRevenueCy."""
    header = csv_record(name.title().replace("_", "") for name in fields)
    return [header, *(csv_record(row.get(name) for name in fields) for row in filings)]


def write_lines(path: Path, lines: Iterable[str], line_separator: str = "\n") -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_separator.join(lines).encode())


def make_dirty_filings(count: int, seed: int = 7) -> list[Record]:
    """Generate skewed filings with nulls, invalid values and duplicates.

    One EIN and one peer group each account for about a third of the rows.
    """
    rng = random.Random(seed)
    filings = []
    for _ in range(count):
        revenue = rng.choice(
            [500_000.0, 1e6, 5e7, *(round(10 ** rng.uniform(4, 8)) for _ in range(12))]
        )
        row = {
            name: float(round(revenue * rng.uniform(-0.05, 0.9)))
            for name in NUMBER_FIELDS
        }
        row |= {
            "ein": f"{rng.randrange(count // 2):09d}",
            "org_name": rng.choice([None, *_EDGE_CASE_NAMES, f"Fund {rng.random()}"]),
            "state": rng.choice([None, "nan", "ca", "CA ", "", "<500K", "TX", "NY"]),
            "tax_year": rng.choice(
                [None, 1900, 2017, 2025, *range(2018, 2025), *range(2018, 2025)]
            ),
            "tax_period_end": rng.choice(
                [None, date(2020, 6, 30), date(2020, 12, 31), date(1601, 1, 1)]
            ),
            "formation_yr": rng.choice(
                [None, -(2**31), 9999, rng.randrange(1900, 2020)]
            ),
            "mission": rng.choice(
                [
                    None,
                    "",
                    "We START\ngardens",
                    "cliníc",
                    '"Food", meals',
                    "x" * 30_000 + " KID",
                ]
            ),
            "ntee_cd": rng.choice(
                [None, "", "\u00a0\te20", " b1", "9Z", "é1", "'", "P20"]
            ),
            "employees": rng.choice(
                [None, -3.0, 0.0, 4.0, 50_000.0, 999_999.0, float(rng.randrange(99))]
            ),
            "volunteers": rng.choice([None, -1.0, 0.0, 20.0]),
            "total_revenue_cy": float(revenue),
            "total_expenses_cy": float(
                round(revenue * rng.choice([1, rng.uniform(0.6, 1.4)]))
            ),
            "release_file": f"{rng.randrange(2019, 2026)}_1_990.csv",
        }
        for name in rng.sample(NUMBER_FIELDS, rng.choice([0, 0, 1, 3, 15])):
            row[name] = rng.choice(
                [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 1.0]
            )
        hot_key = {"ein": "000000001"}
        hot_peer_group = {"state": "CA", "ntee_cd": "B42", "total_revenue_cy": 1e6}
        filings.append(make_filing(**row | rng.choice([hot_key, hot_peer_group, {}])))
    return filings + rng.sample(filings, count // 20)


def write_data_folder(data_dir: Path, filings: Sequence[Record]) -> str:
    """Write all input tables as Parquet: the given filings plus edge-case releases, lookups, scenarios and views."""
    new_filings = make_dirty_filings(40, seed=8)
    release_files = {
        "2026_1_990.csv": [
            *make_release_lines(new_filings[:20]),
            "",
            "000000002,cut short",
            "," * 50,
        ],
        "2026_2_990.csv": make_release_lines(
            new_filings[20:], ["extra", *reversed(list(RETURN_FIELDS)[:-4])]
        ),
        "2026_3_990.csv": [
            "\N{BYTE ORDER MARK}EIN,TaxYear,Employees,TaxPeriodEnd",
            '3,2023.0,"1,200",2024-02-30',
            "N/A,FY23,1e999,",
        ],
        "2026_4_990.csv": make_release_lines([]),
        "draft.csv": make_release_lines(new_filings[:2]),
    }
    lookups = [
        ("000000001", None),
        ("000000001", "Other"),
        ("00-0000001", "Fund"),
        (None, "Fund"),
        (None, ""),
    ]
    lookups += [(None, None), *((row["ein"], None) for row in filings[:20])]
    shocks = [
        (1, "contributions_grants_cy", 100),
        (1, "investment_income_cy", 35),
        (2, "government_grants_amt", 0),
    ]
    shocks += [
        (3, "other_revenue_cy", 50),
        (4, "program_service_rev_cy", 101),
        (4, "government_grants_amt", 60),
    ]
    view_filters = [
        {},
        {},
        {"state": "CA"},
        {"state": "ZZ"},
        {"sector": "Education", "size_category": "500K-1M"},
    ]
    view_filters += [
        {"tax_year": 2019, "tier": "Watch", "min_donation": 1.0},
        {"max_donation": math.nan},
    ]
    tables = {
        "filings": filings,
        "inbox_records": [
            {
                "file_name": name,
                "record_no": i,
                "arrived_at": datetime(2026, 1, 1),
                "record_text": line,
            }
            for name, lines in release_files.items()
            for i, line in enumerate(lines)
        ],
        "org_lookups": [
            {"lookup_id": i, "ein": ein, "org_name": name}
            for i, (ein, name) in enumerate(lookups)
        ],
        "shock_settings": [
            dict(zip(INPUT_TABLES["shock_settings"], row, strict=True))
            for row in shocks
        ],
        "saved_views": [
            {"view_id": i, "page": page, **filters}
            for i, (page, filters) in enumerate(
                itertools.product(["explorer", "gems", "map"], view_filters)
            )
        ],
    }
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, INPUT_TABLES[name]),
            table_path(str(data_dir), name),
            row_group_size=500,
        )
    return str(data_dir)
