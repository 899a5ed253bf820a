"""Funding shock simulation per return: post-shock finances, time to insolvency and recovery time."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, try_divide, when

from ballast.functions.expressions import (
    clip,
    explode_constant_rows,
    first_label,
    alias_columns,
    or_zero,
    safe_divide,
    row_sum,
)
from ballast.functions.recovery import YEARLY_GROWTH, recovery_years
from ballast.schema import KEY

# Fraction of each revenue stream retained after a shock. Omitted streams are unchanged.
Multipliers = Mapping[str, float]
Scenarios = Mapping[str, Multipliers] | Mapping[int, Multipliers]

GRANTS = "contributions_grants_cy"
PROGRAMS = "program_service_rev_cy"
INVESTMENTS = "investment_income_cy"
GOVERNMENT = "government_grants_amt"

# Streams that can be shocked, mapped to their revenue share columns. Losses are summed in this order.
STREAM_SHARES = {
    GRANTS: "grant_dependency",
    PROGRAMS: "program_revenue_share",
    INVESTMENTS: "investment_share",
    GOVERNMENT: "gov_grant_share",
}
SHOCK_INPUTS = (
    *STREAM_SHARES,
    "total_revenue_cy",
    "total_expenses_cy",
    "net_assets_eoy",
)

# The five standard scenarios.
GRANT_SHOCK = "Grant Shock (-30%)"
RECESSION = "Combined Recession (-20%)"
SCENARIOS: Mapping[str, Multipliers] = {
    GRANT_SHOCK: {GRANTS: 0.7},
    "Gov Grant Shock (-50%)": {GOVERNMENT: 0.5},
    "Program Rev Shock (-25%)": {PROGRAMS: 0.75},
    "Investment Shock (-40%)": {INVESTMENTS: 0.6},
    RECESSION: dict.fromkeys(STREAM_SHARES, 0.8),
}

# Post-shock statuses, from best to worst. A return's `severity` is the index of its status here.
STATUSES = {
    "surviving": "Survives (Surplus)",
    "stressed": "Stressed (>12mo reserves)",
    "at_risk": "At Risk (3-12mo reserves)",
    "critical": "Critical (<3mo reserves)",
}
SURVIVING, STRESSED, AT_RISK, CRITICAL = range(len(STATUSES))

MONTHS_HORIZON = 120

DESCRIPTION_COLUMNS = ("org_name", "sector", "state", "size_category")
RESULT_COLUMNS = (
    "shocked_revenue",
    "shocked_net",
    "shocked_margin",
    "months_to_insolvency",
    "status",
    "recovery_years",
)


def drop_pct_to_multiplier(drop_pct: float) -> float:
    """Convert a percentage drop to the fraction of the revenue stream retained."""
    return 1 - drop_pct / 100


def severity_to_status(severity_column: str) -> Column:
    """Map a severity column to its status label."""
    return get(lit(list(STATUSES.values())), severity_column)


def get_scenario_key_type(scenarios: Scenarios) -> str:
    """Return the SQL type of the scenario keys."""
    return "string" if any(isinstance(name, str) for name in scenarios) else "bigint"


def explode_scenarios(scenarios: Scenarios) -> Column:
    """Build a generator column that emits one row per `scenario`, with each stream's multiplier."""
    records = [
        {"scenario": name, **_multiplier_columns(multipliers)}
        for name, multipliers in scenarios.items()
    ]
    fields = (
        f"scenario: {get_scenario_key_type(scenarios)}",
        *(f"{column}: double" for column in _multiplier_columns({})),
    )
    return explode_constant_rows(records, ", ".join(fields))


def apply_scenarios(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Produce one row per return and `scenario`, with the post-shock streams, loss and resulting finances.

    Scenarios are literals in the query plan, so all of them are evaluated in a single scan without a join.
    """
    return _with_outcome(master.select("*", explode_scenarios(scenarios)))


def apply_shock(
    master: DataFrame, multipliers: Multipliers, /, **outcomes: str
) -> DataFrame:
    """Apply one shock and add the selected outcome columns under aliases, for example `loss_if_cut="loss"`."""
    shocked = _with_outcome(
        master.select("*", *alias_columns(_multiplier_columns(multipliers)))
    )
    return shocked.select(
        *master.columns,
        *(col(outcome).alias(name) for name, outcome in outcomes.items()),
    )


def with_recovery(shocked: DataFrame, growth_rate: float = YEARLY_GROWTH) -> DataFrame:
    """Add `recovery_years`: the years until surpluses from revenue growth repay the post-shock deficit."""
    years = recovery_years(
        col("shocked_revenue"), col("total_expenses_cy"), growth_rate
    )
    return shocked.withColumn("recovery_years", years)


def stress_test(master: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Compute the outcome of every scenario for every return."""
    shocked = apply_scenarios(
        master.select(*KEY, *DESCRIPTION_COLUMNS, *SHOCK_INPUTS), scenarios
    )
    outcomes = with_recovery(shocked).withColumn(
        "status", severity_to_status("severity")
    )
    return outcomes.select(*KEY, "scenario", *DESCRIPTION_COLUMNS, *RESULT_COLUMNS)


def _multiplier_columns(multipliers: Multipliers) -> dict[str, float]:
    unknown_streams = sorted(set(multipliers) - set(STREAM_SHARES))
    if unknown_streams:
        raise ValueError(
            f"Not a revenue stream that can be shocked: {', '.join(unknown_streams)}"
        )
    return {
        f"{stream}_multiplier": float(multipliers.get(stream, 1))
        for stream in STREAM_SHARES
    }


def _with_outcome(returns: DataFrame) -> DataFrame:
    return reduce(DataFrame.withColumns, _outcome_steps(), returns)


@cache
def _outcome_steps() -> tuple[Mapping[str, Column], ...]:
    """Build the projections that derive severity from multipliers. Each depends on columns from earlier steps."""
    shocked_streams = {
        stream: or_zero(stream) * col(f"{stream}_multiplier")
        for stream in STREAM_SHARES
    }
    revenue = col("total_revenue_cy") - col("loss")
    net = col("shocked_net")
    months = col("months_to_insolvency")
    runway_months = clip(try_divide("net_assets_eoy", -net / 12), 0, MONTHS_HORIZON)
    return (
        {
            **{f"{stream}_after": amount for stream, amount in shocked_streams.items()},
            "loss": row_sum(
                or_zero(stream) - amount for stream, amount in shocked_streams.items()
            ),
        },
        {"shocked_revenue": revenue, "shocked_net": revenue - col("total_expenses_cy")},
        {
            "shocked_margin": safe_divide(net, col("shocked_revenue")),
            "months_to_insolvency": when(net >= 0, MONTHS_HORIZON).otherwise(
                runway_months
            ),
        },
        {
            "severity": first_label(
                {SURVIVING: net >= 0, STRESSED: months > 12, AT_RISK: months > 3},
                CRITICAL,
            )
        },
    )
