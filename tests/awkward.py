"""Synthetic tables of edge cases: boundary values, nulls, zeros, ties, misspellings and cyclic references."""

from __future__ import annotations

import random
from datetime import timedelta

from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    ACCOUNT_TYPES,
    FEEDS,
    SCHEMAS,
    get_feed_column_aliases,
)
from tests.builders import (
    PORTFOLIO_DATES,
    RERUN,
    make_account,
    make_csv_lines,
    make_approval,
    feed,
    snapshot,
)

_ACCOUNT_VALUES = {
    "account_balance": [
        0.0,
        -250.5,
        60.0,
        80.0,
        80.0,
        80.004,
        150.0,
        151.0,
        500_000.0,
        1e6,
        1e6 + 1,
        5e6,
    ],
    "market_value": [0.0, -100.0, 100.0, 100.0, 100.0, 1e6, 2e6],
    "interest_rate": [0.0, -1.5, 2.0, 4.0, 6.0, 8.0, 9.5],
    "credit_score": [0, 5, 300, 580, 700, 750, 790, 900, 998, 1200],
    "collateral_category": ["Residential Property"] * 3
    + [
        "Agri",
        "Agri ",
        "Commercial",
        "Dev Finance",
        "PI",
        "Other",
        "",
    ],
    "amortization_type": ["P&I", "P&I", "p&i", "InterestOnly", "Bullet"],
    "arrears_amount": [0.0, -10.0, 50.0, 500.0],
    "arrears_days": [-1, 0, 0, 1, 29, 30, 59, 60, 89, 90, 91],
    "account_provision": [0.0, 10.0],
    "age": [-1, 0, 12, 18, 48, 49, 150, 151, 2_000_000_000],
    "geographic_region": ["NSW", "NSW", "nsw", "", "Ōtaki"],
    "currency": ["AUD", "AUD", "aud", "USD"],
    "full_name": ["", " Padded ", 'A "B", C', "back\\slash", "two\nlines", "名前 📈"],
    "offset_flag": ["Y", "Y", "Y", "y", "N"],
    "linked_deposit_account": ["shared", "shared", "shared", "nowhere", ""],
    "linked_deposit_balance": [80.0, 0.0],
}
_FEED_VALUES = {
    "double": [0.0, -0.25, 0.5, 0.75, 1.0],
    "int": [0, 3, 10],
    "string": ["Y", "N", "", "2025-02-30"],
}
_DAY_OFFSETS = [-45, -30, -15, -14, 0, 15, 344, 345, 374, 375, 1094, 1095, 10_950]


def _generate_account_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables: dict[str, list[dict]] = {name: [] for name in (*ACCOUNT_TABLES, *FEEDS)}
    for account_id in range(1, 201):
        values = {}
        for run, as_of in PORTFOLIO_DATES.items():
            if not values or rng.random() < 0.7:
                # A few accounts move to another table, and a third of all accounts belong to one customer.
                table = ACCOUNT_TABLES[(account_id + (rng.random() < 0.05)) % 4]
                values = {
                    name: rng.choice([None, *options])
                    for name, options in _ACCOUNT_VALUES.items()
                }
                values["customer_id"] = rng.choice([0, account_id % 9, account_id])
                values["account_source"] = rng.choice(
                    ["RTE", "BBK", "BBK", "FWD", "rte"]
                )
                values["account_type"] = rng.choice(
                    [ACCOUNT_TYPES[table]] * 8 + ["Retail Loan", "deposit"]
                )
                values["number_id"] = rng.choice(
                    ["shared", f"{account_id}RTE", f"{account_id}BBK"]
                )
                for name, sign in {
                    "date_of_origination": -1,
                    "date_of_settlement": -1,
                    "date_of_maturity": 1,
                }.items():
                    values[name] = rng.choice(
                        [
                            None,
                            *[as_of + timedelta(sign * days) for days in _DAY_OFFSETS],
                        ]
                    )
            if rng.random() < 0.9 and not (
                run == RERUN and (table == "business_loans" or account_id % 3)
            ):
                tables[table] += [
                    make_account(table, account_id, run, **values)
                ] * rng.choice([1, 1, 1, 2, 3])
            for name in FEEDS:
                feed_values = {
                    column: rng.choice([None, *_FEED_VALUES[SCHEMAS[name][column]] * 2])
                    for column in get_feed_column_aliases(name)
                }
                tables[name] += [feed(account_id, run, **feed_values)] * rng.choice(
                    [0, 1, 1, 1, 1, 2]
                )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_model_items(
    rng: random.Random, workspace_id: int, model: str, models: list[str]
) -> list[dict]:
    names = ["net_exposure", "NET_EXPOSURE", "a", "A", "b", "c", None]
    tables = ["landing", rng.choice(models).upper()]
    steps = ["base", "side", "priced", "graded", "last"]
    items = [
        {"step": table, "kind": "column", "field_name": name}
        for table in tables
        for name in rng.sample(names, 4)
    ]
    for position, step in enumerate(steps):
        for _ in range(rng.randint(1, 3)):
            # Occasionally give a step a self-reference or a forward reference.
            sources = (
                [*tables, *steps[:position] * 2]
                if rng.random() < 0.85
                else [*steps, "unknown", None]
            )
            inputs = [
                {"source_step": rng.choice(sources), "source_field": rng.choice(names)}
                for _ in range(3)
            ]
            field = {
                "kind": "field",
                "field_name": rng.choice(names),
                "inputs": rng.choice([None, [], inputs, inputs]),
            }
            star = {"kind": "star", "star_source": rng.choice(sources)}
            items.append(
                {"step": rng.choice([step, step.upper()]), **rng.choice([field, star])}
            )
    return [
        {"workspace_id": workspace_id, "model": model, "item_no": i, **item}
        for i, item in enumerate(items)
    ]


def _generate_governance_tables(rng: random.Random) -> dict[str, list[dict]]:
    files, approvals, items = [], [], []
    models = ["stg_a", "Stg_B", "mart_c"]
    runs = ["r1", "r2", "r3", "r4"]
    paths = [
        f"models/{folder}/{model}.sql"
        for folder in ("staging", "mart")
        for model in models
    ]
    paths += [
        "models/mart/OLD.SQL",
        "models/staging/attic/x.sql",
        "models/mart/x.sql\n",
        "notes.md",
    ]
    for workspace_id in range(12):
        for run_id in rng.sample(runs, 3):
            sampled_paths = rng.sample(paths, rng.choice([1, 4, 9]))
            files += snapshot(
                workspace_id,
                run_id,
                {path: rng.choice(["", "é", "é", "é", "é "]) for path in sampled_paths},
            )
        for _ in range(rng.choice([0, 3, 10, 40])):
            overrides = {
                "status": rng.choice(["APPROVED"] * 4 + ["approved", "REJECTED"]),
                "artifact_hash": rng.choice([None, "h1", "h2"]),
                "approved_by": rng.choice([None, "desk", "Desk"]),
            }
            artifact = rng.choice(["code", "data", "docs"])
            approval = make_approval(
                workspace_id, artifact, rng.choice(runs), rng.randrange(4), **overrides
            )
            approvals += [approval] * rng.choice([1, 2])
        for model in models:
            items += _generate_model_items(rng, workspace_id, model, models)
    return {"workspace_files": files, "approvals": approvals, "model_fields": items}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = make_csv_lines(
        1, "retail_loans", "AccountID,RunTimestamp", "1,r", "", '"open'
    )
    return {
        **_generate_account_tables(rng),
        **_generate_governance_tables(rng),
        "baseline_lines": lines,
    }
