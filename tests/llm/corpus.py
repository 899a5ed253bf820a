"""Test data builders and helpers for the corpus tests. All texts, addresses and numbers in them are synthetic."""

from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ballast.sources.tables import table_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Omitted trailing fields are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(2)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_embeddings(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, Sequence[float | None] | None]],
) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) rows."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to their own name, to test for collisions with an operator's internal or output columns."""
    return df.withColumns({name: lit(name) for name in names})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB against the documents and embeddings tables in a data folder."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
