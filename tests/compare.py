"""Helpers to compare results with expected rows or with a job's SQL statement run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.statements import load_statement


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"create view {path.stem} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_floats = [str(value) for value in values if not isinstance(value, float)]
        return non_floats, [value for value in values if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        _sort_rows(records(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {sorted(row.keys() ^ expected_row.keys())}"
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not diffs, f"{diffs} in the row {row}"


def assert_matches_statement(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result_df, run_query(data_dir, load_statement(name)))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        np.array(scores[labels == 1]), np.array(scores[labels == 0])
    )
    return (np.sign(differences).mean() + 1) / 2
