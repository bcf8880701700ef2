"""Detect drift of SQL model files from their approved baseline and maintain the ledger of approved files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.functions import col

from riskloom.governance.approvals import (
    RELEASE_DESK,
    SignOff,
    get_granted_approvals,
    get_workspace_runs,
)
from riskloom.governance.snapshots import (
    select_compared_snapshots,
    compare_hashes,
    get_comparison_runs,
    is_model_file,
)
from riskloom.operators.skew import adaptive_skew_join
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable, write_report
from riskloom.sources.tables import InputTables

# A workspace's JSON report is split into parts of at most roughly this many changes.
CHANGES_PER_PART = 10_000


def diff_model_files(tables: InputTables, runs: DataFrame) -> DataFrame:
    """Diff the model files of the latest and baseline runs. Contents are hashed during the scan and never shuffled."""
    model_files = tables.read("workspace_files").filter(is_model_file())
    file_hashes = model_files.select(
        "workspace_id", "run_id", "file_path", sha2("file_content", 256).alias("hash")
    )
    return compare_hashes(
        select_compared_snapshots(file_hashes, get_comparison_runs(runs, "code")),
        ["file_path"],
    )


def summarize_code_drift(changes: DataFrame) -> DataFrame:
    """Return one summary row per workspace with model files. Drift is blocking only if a baseline exists."""
    counts = changes.groupBy("workspace_id").agg(
        count("current_hash").alias("current_files"),
        count("baseline_hash").alias("baseline_files"),
        count_if(col("change") != "unchanged").alias("changed_files"),
    )
    is_bootstrap = col("baseline_files") == 0
    return counts.withColumns(
        {
            "is_bootstrap": is_bootstrap,
            "is_blocking": (col("changed_files") > 0) & ~is_bootstrap,
        }
    )


def report_code_drift(runs: DataFrame, changes: DataFrame, output_dir: str) -> None:
    """Write a JSON report per workspace and run, including workspaces with no model files."""
    summary_defaults = {
        "current_files": 0,
        "baseline_files": 0,
        "changed_files": 0,
        "is_bootstrap": True,
        "is_blocking": False,
    }
    summary = (
        get_comparison_runs(runs, "code")
        .join(summarize_code_drift(changes), "workspace_id", "left")
        .fillna(summary_defaults)
    )
    summary = summary.withColumns(
        {
            "lacks_model_files": col("current_files") == 0,
            "parts": greatest(ceil(col("changed_files") / CHANGES_PER_PART), lit(1)),
        }
    )
    changed_files = changes.filter(col("change") != "unchanged")
    change_list = sort_array(
        collect_list(struct("file_path", "change", "current_hash", "baseline_hash"))
    )
    parts = (
        adaptive_skew_join(
            changed_files, summary.select("workspace_id", "parts"), ["workspace_id"]
        )
        .groupBy(
            "workspace_id", (pmod(F.hash("file_path"), col("parts")) + 1).alias("part")
        )
        .agg(change_list.alias("changes"))
    )
    report = summary.join(parts, "workspace_id", "left").fillna({"part": 1})
    write_report(
        report.withColumn("changes", coalesce("changes", array())),
        f"{output_dir}/code_drift",
    )


def code_drift_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the SQL model files added, changed or deleted since each workspace's last approved baseline."""
    tables = InputTables(spark, data_dir)
    runs = materialize(get_workspace_runs(tables))
    changes = materialize(diff_model_files(tables, runs))
    report_code_drift(
        runs, changes, output_dir or create_scratch_dir(spark, "governance")
    )
    changes_with_summary = adaptive_skew_join(
        changes, summarize_code_drift(changes), ["workspace_id"]
    )
    return changes_with_summary.select(*changes.columns, "is_bootstrap", "is_blocking")


def approve_code(
    tables: InputTables,
    output_dir: str,
    sign_off: SignOff,
    run_ids: Sequence[str] | None = None,
    approve: bool = False,
) -> DataFrame:
    """Append the model files of unapproved runs to the ``code_baselines`` ledger and return their ledger rows.

    ``run_ids`` defaults to each workspace's latest run. Without ``approve``, this is a dry run that
    returns the pending rows without appending them.
    """
    join_keys = ["workspace_id", "run_id"]
    snapshots = tables.read("workspace_files")
    if run_ids is None:
        selected_runs = snapshots.groupBy("workspace_id").agg(
            F.max("run_id").alias("run_id")
        )
    else:
        selected_runs = (
            snapshots.filter(col("run_id").isin(list(run_ids)))
            .select(join_keys)
            .distinct()
        )
    approved_runs = (
        get_granted_approvals(tables)
        .filter(col("artifact") == "code")
        .select(join_keys)
        .distinct()
    )
    pending_runs = selected_runs.join(approved_runs, join_keys, "left_anti")

    model_files = adaptive_skew_join(
        snapshots.filter(is_model_file()), pending_runs, join_keys, "left_semi"
    )
    entries = model_files.select(
        *join_keys,
        "file_path",
        sha2("file_content", 256).alias("file_hash"),
        "file_content",
    )
    entries = entries.withColumns(sign_off.columns())
    if not approve:
        return entries.withColumn("status", lit("PENDING"))
    ledger = AppendOnlyTable(
        tables.spark, f"{output_dir}/code_baselines", entries.schema
    )
    ledger.append_new(entries, join_keys)
    return adaptive_skew_join(ledger.read(), pending_runs, join_keys, "left_semi")


def code_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve every workspace's latest SQL files on behalf of the release desk."""
    return approve_code(
        InputTables(spark, data_dir),
        create_scratch_dir(spark, "governance"),
        RELEASE_DESK,
        approve=True,
    )
