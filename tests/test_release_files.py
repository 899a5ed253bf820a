"""Tests for reading CSV release files. All input files, including the corrupted records, are synthetic."""

import random
from datetime import date

import pytest
from ballast.schema import RETURN_FIELDS
from ballast.session import WHOLE_FILE_BYTES_KEY
from ballast.sources import pieces, releases
from ballast.sources.inbox import audit_files
from ballast.sources.large_files import split_release
from tests.comparison import assert_same_rows, collect_column
from tests.limits import settings
from tests.made_up import (
    csv_record,
    make_filing,
    make_dataframe,
    make_release_lines,
    write_lines,
)

EDGE_CASE_TEXTS = [
    '"hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines\n\n",
    "cr\r\nlf",
    "lone\rcr",
    "  padded  ",
    "#1 é",
]


def read_returns(spark, folder):
    return releases.get_accepted_returns(releases.read_folder(spark, str(folder)))


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_csv_round_trip_preserves_returns_in_any_column_order(
    spark, tmp_path, line_break
):
    first = [
        make_filing(mission=text, release_file="a_990.csv")
        for text in [*EDGE_CASE_TEXTS, "long, " * 50_000]
    ]
    second = [
        make_filing(source_file=text, release_file="b [1] 990%.csv")
        for text in EDGE_CASE_TEXTS
    ]
    write_lines(tmp_path / "a_990.csv", make_release_lines(first), line_break)
    write_lines(
        tmp_path / "b [1] 990%.csv",
        make_release_lines(second, list(RETURN_FIELDS)[::-1]),
        line_break,
    )
    assert_same_rows(
        read_returns(spark, tmp_path), make_dataframe(spark, first + second)
    )


def test_landing_records_in_chunks_preserves_arbitrary_text(spark, tmp_path):
    file_name, rng = "a=b:c 990.csv", random.Random(1)
    characters = (
        '"",\\\n\r\t\0 #aé\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{GRINNING FACE}'
    )
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(2_500)
    ]
    returns = [
        make_filing(ein=text, mission=text, source_file=text, release_file=file_name)
        for text in texts
    ]
    lines = enumerate(make_release_lines(returns))
    records = [
        {"file_name": file_name, "record_no": i, "record_text": line}
        for i, line in lines
    ]
    inbox_df = make_dataframe(spark, records[::-1], "inbox_records")

    pieces.land_records(inbox_df, str(tmp_path / "landed"), piece_records=1_000)
    assert len(releases.find_releases(spark, str(tmp_path / "landed"))) == 3
    assert_same_rows(
        read_returns(spark, tmp_path / "landed"), make_dataframe(spark, returns)
    )
    audit = audit_files(inbox_df).first()
    assert (audit.accepted_records, audit.short_records, audit.bad_cells) == (
        len(returns),
        0,
        0,
    )


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "employees",
            {
                " 12 ": 12,
                "-1.5e+3": -1500,
                ".5": 0.5,
                "7.": 7,
                "1,200": None,
                "$5": None,
                "(3)": None,
            },
        ),
        (
            "employees",
            {
                "1d": None,
                "0x10": None,
                "Infinity": None,
                "1e999": None,
                "NaN": None,
                "1\n": None,
            },
        ),
        (
            "tax_year",
            {
                "2021.0": 2021,
                "2.021e3": 2021,
                "2021.5": None,
                "FY2021": None,
                "3000000000": None,
            },
        ),
        (
            "tax_period_end",
            {
                "2024-02-29": date(2024, 2, 29),
                "2024-02-30": None,
                "2024-6-3": None,
                "06/30/2024": None,
            },
        ),
        (
            "zip",
            {
                "00501": "00501",
                "N/A": None,
                "None": None,
                "": None,
                "none": "none",
                " NA": " NA",
            },
        ),
    ],
)
def test_unparseable_values_become_null(spark, tmp_path, field, readings):
    write_lines(
        tmp_path / "990.csv",
        [f"\N{BYTE ORDER MARK}EIN,{field}", *map(csv_record, enumerate(readings))],
    )
    assert collect_column(read_returns(spark, tmp_path), field) == list(
        readings.values()
    )


def test_read_folder_raises_when_no_file_matches_pattern(spark, tmp_path):
    for file_name in ("990.CSV", "990.csv.tmp", "draft.csv"):
        write_lines(tmp_path / file_name, make_release_lines([make_filing()]))
    with pytest.raises(FileNotFoundError, match="990"):
        releases.read_folder(spark, str(tmp_path))
    assert (
        releases.get_accepted_returns(
            releases.read_folder(spark, str(tmp_path), "draft*")
        ).count()
        == 1
    )


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, line_break):
    input_path = tmp_path / "large [1] 990.csv"
    output_dir = tmp_path / "pieces"
    texts = [
        *EDGE_CASE_TEXTS,
        f"a record that spans{line_break}several blocks{line_break}" * 300,
    ] * 5
    returns = [
        make_filing(mission=text, source_file=text, release_file=input_path.name)
        for text in texts
    ]
    write_lines(input_path, make_release_lines(returns), line_break)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        split_release(
            spark, str(input_path), str(output_dir), line_break, piece_records=1_000
        )
    assert len(releases.find_releases(spark, str(output_dir))) == 5
    assert_same_rows(read_returns(spark, output_dir), make_dataframe(spark, returns))


@pytest.mark.parametrize(
    "faulty_lines", [['2,5" nails', '3,7" nails'], ['2,"never closed']]
)
def test_split_release_rejects_malformed_quoting(spark, tmp_path, faulty_lines):
    write_lines(
        tmp_path / "990.csv",
        ['\N{BYTE ORDER MARK}"EIN",Mission', '1,"sound"', *faulty_lines],
    )
    with pytest.raises(ValueError, match="broken in line 3"):
        split_release(spark, str(tmp_path / "990.csv"), str(tmp_path / "pieces"))


def test_files_with_same_name_are_parsed_with_their_own_headers(spark, tmp_path):
    write_lines(
        tmp_path / "2025" / "x_990.csv",
        ["EIN,City,TotalRevenueCY,TotalExpensesCY", "1,Austin,10,5"],
    )
    write_lines(
        tmp_path / "2026" / "x_990.csv",
        ["City,EIN,TotalExpensesCY,TotalRevenueCY", "Boston,2,7,20"],
    )
    returns_df = read_returns(spark, tmp_path).select(
        "ein", "city", "total_revenue_cy", "release_file"
    )
    assert sorted(returns_df.collect()) == [
        ("1", "Austin", 10, "x_990.csv"),
        ("2", "Boston", 20, "x_990.csv"),
    ]


@pytest.mark.parametrize("name", ["_x_990.csv", "2026/late/.x_990.csv"])
def test_matching_hidden_file_raises_error_with_file_name(spark, tmp_path, name):
    for other_name in ("990.csv", "_SUCCESS", "_unfinished/_y_990.csv"):
        write_lines(tmp_path / other_name, make_release_lines([make_filing()]))
    assert len(releases.find_releases(spark, str(tmp_path))) == 1
    write_lines(tmp_path / name, make_release_lines([make_filing()]))
    with pytest.raises(ValueError, match=name):
        releases.read_folder(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("line_break", "last_line", "tasks"),
    [("\r\n", "7,last", 3), ("\n", '7,5" nails', 1)],
)
def test_automatic_splitting_matches_whole_file_read(
    spark, tmp_path, monkeypatch, line_break, last_line, tasks
):
    monkeypatch.setattr(pieces, "MAX_PIECE_RECORDS", 50)
    returns = [make_filing(mission=text) for text in EDGE_CASE_TEXTS * 15]
    lines = [
        "",
        *make_release_lines(returns, ["ein", "mission"]),
        "",
        "too,many,fields",
        last_line,
    ]
    write_lines(tmp_path / "990.csv", lines, line_break)
    with settings(spark, {WHOLE_FILE_BYTES_KEY: 1_000}):
        records_df = releases.read_folder(spark, str(tmp_path))
    assert len(records_df.inputFiles()) == tasks
    assert_same_rows(records_df, releases.read_folder(spark, str(tmp_path)))
