"""Names and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

RUN = "run_timestamp"
KEY = [RUN, "account_id"]
# KEY reordered for shuffles and sorts: Spark compares a prefix of the first column, and run timestamps share a prefix.
JOIN_KEY = ["account_id", RUN]

LOAN_TABLES = ("retail_loans", "business_loans")
DEPOSIT_TABLES = ("retail_deposits", "business_deposits")
BUSINESS_TABLES = ("business_loans", "business_deposits")
ACCOUNT_TABLES = LOAN_TABLES + DEPOSIT_TABLES

TREASURY_FEED = "ftp_inputs"
STRESS_FEED = "stress_inputs"
FEES_FEED = "fees_costs"
PARAMETERS_FEED = "simulated_parameters"
FEEDS = (TREASURY_FEED, STRESS_FEED, FEES_FEED, PARAMETERS_FEED)
RAW_TABLES = ACCOUNT_TABLES + FEEDS

# The expected account type for each account table.
ACCOUNT_TYPES = {
    "retail_loans": "Retail Loan",
    "business_loans": "Business Loan",
    "retail_deposits": "Retail Deposit",
    "business_deposits": "Business Deposit",
}

_KEY_FIELDS = {"account_id": "bigint", RUN: "string"}
_DATED_KEY_FIELDS = {**_KEY_FIELDS, "date_of_portfolio": "date"}
_IDENTITY_FIELDS = {
    **_DATED_KEY_FIELDS,
    "number_id": "string",
    "account_source": "string",
    "account_type": "string",
    "customer_id": "bigint",
}
_HOLDER_FIELDS = {
    "age": "int",
    "geographic_region": "string",
    "currency": "string",
    "full_name": "string",
}
_LOAN_FIELDS = {
    "account_balance": "double",
    "market_value": "double",
    "interest_rate": "double",
    "credit_score": "int",
    "collateral_category": "string",
    "amortization_type": "string",
    "date_of_origination": "date",
    "date_of_settlement": "date",
    "date_of_maturity": "date",
    "arrears_amount": "double",
    "arrears_days": "int",
    "account_provision": "double",
}
_DEPOSIT_FIELDS = {
    "account_balance": "double",
    "interest_rate": "double",
    "credit_score": "int",
    "date_of_origination": "date",
}
_LINKED_DEPOSIT_FIELDS = {
    "offset_flag": "string",
    "linked_deposit_account": "string",
    "linked_deposit_balance": "double",
}
_LINKED_LOAN_FIELDS = {"linked_loan_account": "string", "linked_loan_balance": "double"}

SCHEMAS: dict[str, dict[str, str]] = {
    "retail_loans": {
        **_IDENTITY_FIELDS,
        **_LINKED_DEPOSIT_FIELDS,
        **_LOAN_FIELDS,
        **_HOLDER_FIELDS,
    },
    "business_loans": {**_IDENTITY_FIELDS, **_LOAN_FIELDS, **_HOLDER_FIELDS},
    "retail_deposits": {
        **_IDENTITY_FIELDS,
        **_LINKED_LOAN_FIELDS,
        **_DEPOSIT_FIELDS,
        **_HOLDER_FIELDS,
    },
    "business_deposits": {**_IDENTITY_FIELDS, **_DEPOSIT_FIELDS, **_HOLDER_FIELDS},
    TREASURY_FEED: {
        **_DATED_KEY_FIELDS,
        "interest_rate_type": "string",
        "base_rate": "double",
        "addon_rate": "double",
        "basis_cost": "double",
        "liquidity_rate": "double",
        "funding_index": "double",
    },
    STRESS_FEED: {
        **_DATED_KEY_FIELDS,
        "stress_score": "double",
        "macro_volatility_index": "double",
        "withdrawal_history": "int",
        "monthly_deposit_frequency": "int",
    },
    FEES_FEED: {
        **_DATED_KEY_FIELDS,
        "fees_charged": "double",
        "funding_cost": "double",
        "operational_cost": "double",
    },
    PARAMETERS_FEED: {
        **_KEY_FIELDS,
        "arrears_flag": "string",
        "arrears_pct": "double",
        "provision_flag": "string",
        "provision_pct": "double",
        "cashback_flag": "string",
        "cashback_pct": "double",
        "advance_pct": "double",
        "collateral_pct": "double",
        "funding_cost_pct": "double",
        "fees_amount_pct": "double",
        "operational_cost_pct": "double",
        "debt_service_ratio": "double",
        "dev_cost_ratio": "double",
        "annual_review_date": "string",
        "rating_date": "string",
        "insurance_expiry_date": "string",
        "monthly_deposit_frequency": "int",
    },
    "baseline_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "table_name": "string",
        "line_text": "string",
    },
    "workspace_files": {
        "workspace_id": "bigint",
        "run_id": "string",
        "file_path": "string",
        "file_content": "string",
    },
    "approvals": {
        "workspace_id": "bigint",
        "artifact": "string",
        "run_id": "string",
        "artifact_hash": "string",
        "status": "string",
        "approved_at": "timestamp",
        "approved_by": "string",
    },
    "model_fields": {
        "workspace_id": "bigint",
        "model": "string",
        "item_no": "int",
        "step": "string",
        "kind": "string",
        "field_name": "string",
        "star_source": "string",
        "inputs": "array<struct<source_step:string,source_field:string>>",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_feed_column_aliases(feed: str) -> dict[str, str]:
    """Map a feed's value columns to the aliases used when it is joined to accounts.

    Two feeds have a ``monthly_deposit_frequency`` column, so the stress feed's is renamed to avoid a collision.
    """
    aliases = (
        {"monthly_deposit_frequency": "stress_deposit_frequency"}
        if feed == STRESS_FEED
        else {}
    )
    return {
        name: aliases.get(name, name)
        for name in SCHEMAS[feed]
        if name not in _DATED_KEY_FIELDS
    }


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_declared_schema(df: DataFrame, table_name: str) -> None:
    expected = SCHEMAS[table_name]
    actual = dict(df.dtypes)
    require_columns(df, expected, table_name)
    mismatches = [
        f"{name} is {actual[name]}, not {data_type}"
        for name, data_type in expected.items()
        if actual[name] != data_type
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
