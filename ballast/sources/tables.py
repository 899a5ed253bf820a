"""Read input tables from a data folder and write tables to new folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.schema import INPUT_TABLES, to_ddl

_HIGH_CARDINALITY_COLUMNS = ("ein", "org_name", "mission", "source_file")
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its expected schema; fails if the table is missing."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as Parquet to a folder that must not exist yet.

    Dictionary encoding is disabled for high-cardinality columns such as amounts and free text: building a dictionary
    and then falling back to plain encoding would double the write time. Zstandard compresses plain-encoded columns
    much better than Spark's default codec, even at its fastest level.
    """
    plain_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" or name in _HIGH_CARDINALITY_COLUMNS
    ]
    options = {f"parquet.enable.dictionary#{name}": "false" for name in plain_columns}
    rows.write.options(**_COMPRESSION, **options).partitionBy(*partition_by).parquet(
        path
    )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files with headers, for spreadsheets and other tools, to a folder that must not exist yet."""
    rows.write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_CSV_DIALECT,
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`. Empty strings are read as null, and malformed records raise an error."""
    return spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_DIALECT)
