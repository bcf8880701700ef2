"""Publish runs whose row counts are within tolerance of the last released run, and hold the rest for review."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, size, struct, to_json, when
from pyspark.sql.functions import col

from riskloom.governance.approvals import RELEASE_DESK
from riskloom.plans.marts import ACCOUNT_MART_COLUMNS, CAPITAL_MART_COLUMNS, MARTS
from riskloom.plans.master import to_master, value_accounts
from riskloom.quality.history import BLOCK_VARIANCE
from riskloom.session import run_concurrently, create_small_df
from riskloom.sources import files
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    PARAMETERS_FEED,
    RUN,
    STRESS_FEED,
    TREASURY_FEED,
)
from riskloom.sources.scratch import ScratchTables, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable
from riskloom.sources.tables import InputTables, source_table

_DECISIONS_SCHEMA = """
    run_timestamp string, baseline_run string, blocking_tables array<string>, is_released boolean,
    table_rows array<struct<table_name: string, current_rows: bigint, baseline_rows: bigint>>
"""
_TOTALS_INPUT_SCHEMA = (
    "run_timestamp string, expected_credit_loss double, total_rwa double"
)


class ReleaseDecision(NamedTuple):
    run: str
    baseline_run: str | None
    blocking_tables: list[str]
    is_released: bool
    table_rows: list[tuple[str, int, int]]


def evaluate_runs(
    tables: InputTables, approved_runs: Collection[str]
) -> Iterator[ReleaseDecision]:
    """Yield a release decision for each run, oldest first. Only one count per run and table is collected to the driver."""
    count_rows = tables.account_rows().groupBy(RUN, source_table()).count().collect()
    row_counts, baseline_run = {
        (run, table): count for run, table, count in count_rows
    }, None
    for run in sorted({run for run, _ in row_counts}):
        table_counts = [
            (
                name,
                row_counts.get((run, name), 0),
                row_counts.get((baseline_run, name), 0),
            )
            for name in sorted(ACCOUNT_TABLES)
        ]
        drifted_tables = [
            name
            for name, current, baseline in table_counts
            if abs(current - baseline) / max(baseline, 1) > BLOCK_VARIANCE
        ]
        blocking_tables = [] if baseline_run is None else drifted_tables
        decision = ReleaseDecision(
            run,
            baseline_run,
            blocking_tables,
            not blocking_tables or run in approved_runs,
            table_counts,
        )
        yield decision
        baseline_run = run if decision.is_released else baseline_run


def run_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    approved_runs: Sequence[str] = (),
    reviewer: str = RELEASE_DESK.approved_by,
) -> DataFrame:
    """Validate each run against the last released run, publish marts for those that pass, and hold the rest.

    A run is held if any account table's row count changed by more than 20%, unless ``reviewer`` has approved it.
    Writes marts to ``released``, held runs to ``release_requests``, and each decision once to ``release_ledger``.
    Returns the decisions with totals read back from the published account mart.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "release")
    decisions = list(evaluate_runs(tables, approved_runs))
    released_runs = [decision.run for decision in decisions if decision.is_released]
    _publish_runs(tables, f"{output_dir}/released", released_runs)

    decisions_df = create_small_df(spark, decisions, _DECISIONS_SCHEMA)
    ledger_df = decisions_df.withColumns(
        {
            "decision_id": sha2(
                to_json(struct(RUN, "baseline_run", "is_released")), 256
            ),
            "approved_by": when(
                col("is_released") & (size("blocking_tables") > 0), reviewer
            ),
        }
    )
    for name, df in {
        "release_requests": ledger_df.filter("NOT is_released"),
        "release_ledger": ledger_df,
    }.items():
        AppendOnlyTable(
            spark, f"{output_dir}/{name}", df.schema, file_format="json"
        ).append_new(df, ["decision_id"])

    totals_df = (
        _read_published_accounts(spark, f"{output_dir}/released")
        .groupBy(RUN)
        .agg(
            F.count("*").alias("accounts"),
            F.sum("expected_credit_loss").alias("total_ecl"),
            F.sum("total_rwa").alias("total_rwa"),
        )
    )
    summary_df = decisions_df.drop("table_rows").withColumn(
        "is_current", col(RUN).isin(released_runs[-1:])
    )
    return summary_df.join(totals_df, RUN, "left").fillna({"accounts": 0})


def _list_run_folders(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        unquote(folder.partition("=")[2]): folder
        for folder in files.glob_paths(spark, path, f"{RUN}=*")
    }


def _publish_runs(tables: InputTables, path: str, released_runs: Sequence[str]) -> None:
    """Build marts for released runs not yet published. A single rename publishes a run's three marts atomically."""
    spark = tables.spark
    published_folders = _list_run_folders(tables.spark, path)
    # Approving an earlier run changes the baseline of later runs, which may then need to be withdrawn for review.
    for run in published_folders.keys() - released_runs:
        files.move(
            spark,
            f"{path}/{published_folders[run]}",
            f"{path}/_withdrawn/{uuid.uuid4().hex}/{published_folders[run]}",
        )
    unpublished_runs = [run for run in released_runs if run not in published_folders]
    if not unpublished_runs:
        return

    valued_accounts = value_accounts(
        InputTables(spark, tables.folder, unpublished_runs),
        feeds=(PARAMETERS_FEED, TREASURY_FEED, STRESS_FEED),
        ranked=False,
    )
    columns = dict.fromkeys(
        [*ACCOUNT_MART_COLUMNS, *CAPITAL_MART_COLUMNS, "customer_risk_segment"]
    )
    staging_dir = files.TempDirectory(spark, path, "_incoming")
    with ScratchTables(spark) as scratch:
        master_df = scratch.table(to_master(valued_accounts).select(*columns))
        writers = {
            name: build_mart(master_df).write.partitionBy(RUN)
            for name, build_mart in MARTS.items()
        }
        run_concurrently(
            spark,
            [
                partial(writer.parquet, f"{staging_dir.path}/{name}")
                for name, writer in writers.items()
            ],
        )
    for folder in _list_run_folders(
        spark, f"{staging_dir.path}/mart_account_summary"
    ).values():
        for name in MARTS:
            files.move(
                spark,
                f"{staging_dir.path}/{name}/{folder}",
                f"{staging_dir.path}/{folder}/mart={name}",
            )
        files.move(spark, f"{staging_dir.path}/{folder}", f"{path}/{folder}")
    staging_dir.release()


def _read_published_accounts(spark: SparkSession, path: str) -> DataFrame:
    mart_paths = [
        f"{path}/{folder}/mart=mart_account_summary"
        for folder in _list_run_folders(spark, path).values()
    ]
    return (
        spark.read.load(mart_paths, "parquet", _TOTALS_INPUT_SCHEMA, basePath=path)
        if mart_paths
        else create_small_df(spark, [], _TOTALS_INPUT_SCHEMA)
    )
