"""Registry of named queries, with independent SQL reference implementations for most of them."""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ballast.queries import (
    benchmarks,
    dashboard,
    data_quality,
    impact,
    ingest,
    measures,
    model_evidence,
    risk_model,
    stress_tests,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    measures,
    data_quality,
    benchmarks,
    risk_model,
    stress_tests,
    impact,
    dashboard,
    studies,
    model_evidence,
)
_SQL_FOLDER = resources.files(__package__) / "sql"

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def load_equivalent_sql() -> dict[str, str]:
    """Return an equivalent DuckDB statement over the input tables for each query that has a SQL implementation.

    A file in the `sql` directory may select from another by name. Its dependencies are prepended as CTEs.
    """
    bodies = {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in _SQL_FOLDER.iterdir()
    }
    deps = {
        name: sorted(bodies.keys() & re.findall(r"(?:FROM|JOIN)\s+(\w+)", body))
        for name, body in bodies.items()
    }

    def resolve_deps(name: str) -> dict[str, list[str]]:
        return {name: deps[name]} | {
            key: value for dep in deps[name] for key, value in resolve_deps(dep).items()
        }

    def build_statement(name: str) -> str:
        ctes = TopologicalSorter(resolve_deps(name)).static_order()
        return (
            "WITH "
            + ",\n".join(f"{cte} AS (\n{bodies[cte]}\n)" for cte in ctes)
            + f"\nSELECT * FROM {name}"
        )

    return {name: build_statement(name) for name in QUERIES if name in bodies}
