"""Deduplicate and clean raw filings into the master table: one return per organisation and tax year."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lower,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from ballast.functions import finance, risk, sectors
from ballast.functions.expressions import (
    clip,
    finite_or_null,
    is_true,
    or_zero,
    row_sum,
)
from ballast.schema import FILING_FIELDS, KEY, MASTER_COLUMNS, NUMBER_FIELDS

# Deduplication keeps the first return per key, ordered by these columns descending with nulls last.
DEDUP_ORDER_COLUMNS = ("tax_period_end", "source_file", "release_file")

# Employee counts above this are placeholders such as 999999.
MAX_EMPLOYEES = 50_000


@dataclass(frozen=True)
class YearRange:
    """Inclusive range of tax years in the panel."""

    first: int = 2018
    last: int = 2024

    def cover(self) -> Column:
        """Check whether `tax_year` is in the range. Evaluates to null for a null tax year."""
        return col("tax_year").between(self.first, self.last)


PANEL_YEARS = YearRange()


def is_positive(column: str) -> Column:
    """Check whether a column is non-null and greater than 0."""
    return is_true(col(column) > 0)


def nullify_non_finite(filings: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    input_cols = set(filings.columns)
    return filings.withColumns(
        {name: expr for name, expr in _finite_amounts().items() if name in input_cols}
    )


def keep_latest(returns: DataFrame, break_ties: bool = False) -> DataFrame:
    """Deduplicate returns, keeping the latest per key.

    Release files can contain distinct records that tie on all `DEDUP_ORDER_COLUMNS`. With `break_ties`, a content
    hash makes the choice deterministic. Spark also applies the window limit before the shuffle, so a heavily skewed
    key shuffles only one row per task.
    """
    order_cols = (
        [*DEDUP_ORDER_COLUMNS, xxhash64(*FILING_FIELDS)]
        if break_ties
        else DEDUP_ORDER_COLUMNS
    )
    version_no = row_number().over(
        Window.partitionBy(*KEY).orderBy(*map(desc_nulls_last, order_cols))
    )
    return (
        returns.withColumn("version_no", version_no)
        .filter(col("version_no") == 1)
        .drop("version_no")
    )


def latest_with_counts(filings: DataFrame) -> DataFrame:
    """Get the latest return per key, with no year filter, and the key's raw row count as `version_count`."""
    non_key_cols = [name for name in filings.columns if name not in KEY]
    latest = filings.groupBy(*KEY).agg(
        max_by(struct(non_key_cols), struct(*DEDUP_ORDER_COLUMNS)).alias("winner"),
        count("*").alias("version_count"),
    )
    return nullify_non_finite(latest.select(*KEY, "winner.*", "version_count")).select(
        *filings.columns, "version_count"
    )


def with_sectors(returns: DataFrame) -> DataFrame:
    """Add `ntee_group`, `code_sector`, `mission_sector`, and `sector`, which prefers the code over the mission.

    `sector` does not reference `mission_sector`, so selecting it alone searches mission text only if `code_sector` is null.
    """
    mission_lower = lower("mission")
    return (
        returns.withColumn("ntee_group", sectors.major_group("ntee_cd"))
        .withColumn("code_sector", sectors.sector_of_group("ntee_group"))
        .withColumns(
            {
                "lowered": mission_lower,
                "lowered_if_uncoded": when(isnull("code_sector"), mission_lower),
            }
        )
        .withColumns(
            {
                "mission_sector": sectors.sector_of_mission("lowered"),
                "sector": coalesce(
                    "code_sector", sectors.sector_of_mission("lowered_if_uncoded")
                ),
            }
        )
        .drop("lowered", "lowered_if_uncoded")
    )


def sector_source() -> Column:
    """Label whether the sector assigned by `with_sectors` came from the NTEE code or the mission text."""
    return when(isnull("code_sector"), "mission").otherwise("code")


def prepare_latest_returns(
    filings: DataFrame, years: YearRange = PANEL_YEARS, break_ties: bool = False
) -> DataFrame:
    """Deduplicate and clean the panel's returns, adding derived metrics and a `usable` validation flag.

    Returns without an EIN are dropped. Deduplication runs before cleaning, so an unusable amendment still
    supersedes the original return. Sectors are assigned before the shuffle to avoid shuffling mission text
    for analyses that do not select it.
    """
    candidates = with_sectors(filings.filter(isnotnull("ein") & years.cover()))
    latest = nullify_non_finite(keep_latest(candidates, break_ties)).withColumns(
        _cleaning_expressions()
    )
    is_usable = is_positive("total_revenue_cy") & is_positive("total_expenses_cy")
    return latest.withColumns(
        {
            **finance.financial_ratios(),
            **finance.growth_rates(),
            **finance.org_traits(),
            "usable": is_usable,
        }
    )


def get_usable_returns(
    filings: DataFrame, years: YearRange = PANEL_YEARS, break_ties: bool = False
) -> DataFrame:
    """Get the deduplicated returns that pass validation, keeping all intermediate columns."""
    return prepare_latest_returns(filings, years, break_ties).filter("usable")


def build_master(
    filings: DataFrame, years: YearRange = PANEL_YEARS, break_ties: bool = False
) -> DataFrame:
    """Build the master table: one cleaned return per organisation and tax year, with all derived metrics."""
    return get_usable_returns(filings, years, break_ties).select(*MASTER_COLUMNS)


def with_risk(master: DataFrame) -> DataFrame:
    """Add the distress label `at_risk` and the `resilience_score`."""
    return master.withColumns(
        {"at_risk": risk.at_risk(), "resilience_score": risk.resilience_score()}
    )


def revenue_streams(master: DataFrame) -> DataFrame:
    """Break each return's revenue into five non-overlapping streams, with their sum and the unexplained remainder."""
    streams = finance.separate_streams()
    total = row_sum(streams.values())
    revenue_cols = {
        **streams,
        "stream_sum": total,
        "unexplained_revenue": col("total_revenue_cy") - total,
    }
    return master.withColumns(revenue_cols).select(*KEY, *revenue_cols)


@cache
def _finite_amounts() -> Mapping[str, Column]:
    return {name: finite_or_null(col(name)) for name in NUMBER_FIELDS}


@cache
def _cleaning_expressions() -> Mapping[str, Column]:
    employees = col("employees")
    return {
        "government_grants_amt": or_zero("government_grants_amt"),
        "employees": when(employees <= MAX_EMPLOYEES, clip(employees, low=0)),
        "volunteers": clip(col("volunteers"), low=0),
    }
