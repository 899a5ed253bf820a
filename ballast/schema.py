"""Input table schemas and master table columns."""

from collections.abc import Mapping

KEY = ("ein", "tax_year")

# Tax return schema. Suffixes: cy = current year, py = prior year, eoy = end of year, boy = beginning of year.
RETURN_FIELDS = {
    "ein": "string",
    "org_name": "string",
    "state": "string",
    "city": "string",
    "zip": "string",
    "tax_year": "int",
    "tax_period_end": "date",
    "form_type": "string",
    "formation_yr": "int",
    "mission": "string",
    "ntee_cd": "string",
    "employees": "double",
    "volunteers": "double",
    "gross_receipts": "double",
    "total_revenue_cy": "double",
    "total_revenue_py": "double",
    "contributions_grants_cy": "double",
    "contributions_grants_py": "double",
    "program_service_rev_cy": "double",
    "program_service_rev_py": "double",
    "investment_income_cy": "double",
    "other_revenue_cy": "double",
    "government_grants_amt": "double",
    "total_expenses_cy": "double",
    "total_expenses_py": "double",
    "salaries_cy": "double",
    "fundraising_exp_cy": "double",
    "program_svc_expenses": "double",
    "net_revenue_cy": "double",
    "net_revenue_py": "double",
    "total_assets_eoy": "double",
    "total_assets_boy": "double",
    "total_liabilities_eoy": "double",
    "total_liabilities_boy": "double",
    "net_assets_eoy": "double",
    "net_assets_boy": "double",
    "source_file": "string",
}

FILING_FIELDS = {**RETURN_FIELDS, "release_file": "string"}

NUMBER_FIELDS = tuple(
    name for name, dtype in RETURN_FIELDS.items() if dtype == "double"
)

DERIVED_COLUMNS = (
    "grant_dependency",
    "program_revenue_share",
    "investment_share",
    "gov_grant_share",
    "surplus_margin",
    "program_expense_ratio",
    "fundraising_ratio",
    "salary_ratio",
    "debt_ratio",
    "reserve_months",
    "asset_liability_ratio",
    "revenue_growth",
    "expense_growth",
    "contribution_growth",
    "net_asset_growth",
    "org_age",
    "size_category",
    "revenue_per_employee",
    "log_revenue",
    "log_assets",
    "ntee_group",
    "sector",
)
MASTER_COLUMNS = (*FILING_FIELDS, *DERIVED_COLUMNS)

INPUT_TABLES = {
    "filings": FILING_FIELDS,
    "inbox_records": {
        "file_name": "string",
        "record_no": "bigint",
        "arrived_at": "timestamp",
        "record_text": "string",
    },
    "org_lookups": {"lookup_id": "bigint", "ein": "string", "org_name": "string"},
    "shock_settings": {
        "scenario_id": "bigint",
        "revenue_stream": "string",
        "drop_pct": "int",
    },
    "saved_views": {
        "view_id": "bigint",
        "page": "string",
        "sector": "string",
        "size_category": "string",
        "state": "string",
        "tax_year": "int",
        "tier": "string",
        "min_donation": "double",
        "max_donation": "double",
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
