"""Financial metrics computed from a single return."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p

from ballast.functions.expressions import clip, first_label, growth_rate, safe_divide

RATIO_LIMIT = 2
GROWTH_LIMIT = 5
RESERVE_MONTHS_LIMIT = 120

# Size classes in ascending order, each with its inclusive upper bound on annual revenue.
SIZE_CLASSES = {
    "<500K": 500_000,
    "500K-1M": 1_000_000,
    "1M-5M": 5_000_000,
    "5M-10M": 10_000_000,
    "10M-50M": 50_000_000,
    "50M+": float("inf"),
}

# Ratios that are clipped to +/-RATIO_LIMIT, as (numerator, denominator) column names.
BOUNDED_RATIOS = {
    "grant_dependency": ("contributions_grants_cy", "total_revenue_cy"),
    "program_revenue_share": ("program_service_rev_cy", "total_revenue_cy"),
    "investment_share": ("investment_income_cy", "total_revenue_cy"),
    "gov_grant_share": ("government_grants_amt", "total_revenue_cy"),
    "surplus_margin": ("net_revenue_cy", "total_revenue_cy"),
    "program_expense_ratio": ("program_svc_expenses", "total_expenses_cy"),
    "fundraising_ratio": ("fundraising_exp_cy", "total_expenses_cy"),
    "salary_ratio": ("salaries_cy", "total_expenses_cy"),
    "debt_ratio": ("total_liabilities_eoy", "total_assets_eoy"),
}


def monthly_expenses() -> Column:
    """Compute average monthly expenses."""
    return col("total_expenses_cy") / 12


@cache
def unlimited_ratios() -> Mapping[str, Column]:
    """Compute the ratios in `BOUNDED_RATIOS` without clipping."""
    return {
        name: safe_divide(numerator, col(denominator))
        for name, (numerator, denominator) in BOUNDED_RATIOS.items()
    }


@cache
def financial_ratios() -> Mapping[str, Column]:
    """Compute revenue mix, spending and balance-sheet ratios. Clipping keeps data entry errors from dominating means."""
    reserve_months = safe_divide("net_assets_eoy", monthly_expenses())
    return {
        **{
            name: clip(ratio, -RATIO_LIMIT, RATIO_LIMIT)
            for name, ratio in unlimited_ratios().items()
        },
        "reserve_months": clip(
            reserve_months, -RESERVE_MONTHS_LIMIT, RESERVE_MONTHS_LIMIT
        ),
        "asset_liability_ratio": safe_divide(
            "total_assets_eoy", col("total_liabilities_eoy")
        ),
    }


@cache
def growth_rates() -> Mapping[str, Column]:
    """Compute year-over-year growth. Each return reports both years, so no other return is needed."""
    return {
        "revenue_growth": clip(
            growth_rate("total_revenue_cy", "total_revenue_py"),
            -GROWTH_LIMIT,
            GROWTH_LIMIT,
        ),
        "expense_growth": clip(
            growth_rate("total_expenses_cy", "total_expenses_py"),
            -GROWTH_LIMIT,
            GROWTH_LIMIT,
        ),
        "contribution_growth": growth_rate(
            "contributions_grants_cy", "contributions_grants_py"
        ),
        "net_asset_growth": growth_rate("net_assets_eoy", "net_assets_boy"),
    }


@cache
def org_traits() -> Mapping[str, Column]:
    """Compute the organisation's age and size features."""
    revenue = col("total_revenue_cy")
    return {
        "org_age": clip(col("tax_year").cast("bigint") - col("formation_yr"), low=0),
        "size_category": first_label(
            {size: revenue <= upper_bound for size, upper_bound in SIZE_CLASSES.items()}
        ),
        "revenue_per_employee": safe_divide(revenue, col("employees")),
        "log_revenue": log1p(revenue),
        "log_assets": log1p(clip(col("total_assets_eoy"), low=0)),
    }


def separate_streams() -> Mapping[str, Column]:
    """Split revenue into five streams. Reported contributions include government grants, so those are subtracted."""
    government_grants = col("government_grants_amt")
    return {
        "private_gifts": col("contributions_grants_cy") - government_grants,
        "government_grants": government_grants,
        "program_revenue": col("program_service_rev_cy"),
        "investment_income": col("investment_income_cy"),
        "other_revenue": col("other_revenue_cy"),
    }
