"""Builders for small input tables. All rows, names and amounts in the tests are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import (
    ACCOUNT_TYPES,
    BUSINESS_TABLES,
    LOAN_TABLES,
    SCHEMAS,
)

OCTOBER = "2024-11-01_02-00-00"
NOVEMBER = "2024-12-01_02-00-00"
RERUN = "2024-12-03_15-00-00"
DECEMBER = "2025-01-01_02-00-00"
PORTFOLIO_DATES = {
    OCTOBER: date(2024, 10, 31),
    NOVEMBER: date(2024, 11, 30),
    RERUN: date(2024, 11, 30),
    DECEMBER: date(2024, 12, 31),
}

_INPUT_STRUCT = pa.struct([("source_step", pa.string()), ("source_field", pa.string())])
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    SCHEMAS["model_fields"]["inputs"]: pa.list_(_INPUT_STRUCT),
}


class InputDirectory:
    """A directory of input tables. Each ``add`` call appends one Parquet file to each given table."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._deliveries = 0
        self.add(**dict.fromkeys(SCHEMAS, []))

    def add(self, **tables: list[dict]) -> InputDirectory:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                [
                    (column, _ARROW_TYPES[dtype])
                    for column, dtype in SCHEMAS[name].items()
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"part-{self._deliveries:03d}.parquet",
            )
        self._deliveries += 1
        return self

    def reshape(self, name: str, transform) -> None:
        """Rewrite each file of an input table by applying ``transform`` to its Arrow table."""
        for file in Path(self.path, f"{name}.parquet").iterdir():
            pq.write_table(transform(pq.read_table(file)), file)


def make_account(table: str, account_id: int, run: str = OCTOBER, **values) -> dict:
    """Build an account row from defaults, overridden by ``values``."""
    source = "BBK" if table in BUSINESS_TABLES else "RTE"
    defaults = {
        "number_id": f"{account_id}{source}",
        "account_source": source,
        "account_type": ACCOUNT_TYPES[table],
        "customer_id": account_id,
        "account_balance": 100_000.0 if table in LOAN_TABLES else -1_000.0,
        "market_value": 200_000.0,
        "interest_rate": 6.0,
        "credit_score": 800,
        "collateral_category": "Residential Property",
        "amortization_type": "P&I",
        "date_of_origination": date(2023, 11, 1),
        "date_of_settlement": date(2023, 11, 1),
        "date_of_maturity": date(2025, 10, 26),
        "arrears_amount": 0.0,
        "arrears_days": 0,
        "account_provision": 0.0,
        "age": 40,
        "geographic_region": "NSW",
        "currency": "AUD",
        "full_name": "Test Holder",
    }
    row = feed(account_id, run, **(defaults | values))
    return {name: row.get(name) for name in SCHEMAS[table]}


def loan(account_id: int, run: str = OCTOBER, **values) -> dict:
    return make_account("retail_loans", account_id, run, **values)


def deposit(account_id: int, run: str = OCTOBER, **values) -> dict:
    return make_account("retail_deposits", account_id, run, **values)


def feed(account_id: int, run: str = OCTOBER, **values) -> dict:
    return {
        "account_id": account_id,
        "run_timestamp": run,
        "date_of_portfolio": PORTFOLIO_DATES[run],
        **values,
    }


def make_csv_lines(file_id: int, table: str, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "table_name": table, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def snapshot(workspace_id: int, run_id: str, files: dict[str, str]) -> list[dict]:
    return [
        {
            "workspace_id": workspace_id,
            "run_id": run_id,
            "file_path": path,
            "file_content": content,
        }
        for path, content in files.items()
    ]


def make_approval(
    workspace_id: int, artifact: str, run_id: str, hour: int = 0, **values
) -> dict:
    approved_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    return {
        "workspace_id": workspace_id,
        "artifact": artifact,
        "run_id": run_id,
        "status": "APPROVED",
        "approved_at": approved_at,
        **values,
    }
