"""Release gates for code, data and documentation, in that order. A workspace stops at the first gate pending review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, inline, lit, struct, when
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.functions.labels import first_match
from riskloom.governance.approvals import ARTIFACTS, get_workspace_runs
from riskloom.governance.code import (
    summarize_code_drift,
    diff_model_files,
    report_code_drift,
)
from riskloom.governance.data import data_drift, report_data_drift
from riskloom.governance.docs import docs_drift, report_docs_drift
from riskloom.sources.schemas import RUN
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable
from riskloom.sources.tables import InputTables

_GATE_KEYS = ["workspace_id", "run_id", "gate"]
_STATE_SCHEMA = """
    workspace_id bigint, gate_no int, gate string, run_id string,
    needs_review boolean, is_approved boolean, state string
"""


def governance_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the release gates for each workspace's latest run. Workspaces never block each other.

    Each check writes its own report. Waiting gates are appended to ``review_requests`` and state changes to
    ``gate_audit``, both idempotently. A passed gate stays passed for that run: later calls resume after it and
    skip checks that no workspace needs. Account data is not part of the workspace snapshot, so a passed data
    gate remains valid only while that data is unchanged. This job never grants approvals.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "governance")
    data_drift_df = data_drift(tables)
    data_run, manifest_hash, is_blocked = data_drift_df.select(
        RUN, "manifest_hash", "run_blocked"
    ).first()
    is_data_gate = col("gate") == "data"
    evidence = f"{data_run} {manifest_hash}"

    audit_table = AppendOnlyTable(
        spark,
        f"{output_dir}/gate_audit",
        StructType.fromDDL(f"{_STATE_SCHEMA}, evidence string, pass_no int"),
    )
    latest_entry = F.max(struct("pass_no", "needs_review", "state", "evidence"))
    latest_audit_df = (
        audit_table.read()
        .groupBy(_GATE_KEYS)
        .agg(latest_entry.alias("latest"))
        .select(*_GATE_KEYS, "latest.*")
    )
    valid_audit_df = latest_audit_df.filter(
        ~is_data_gate
        | ((col("evidence") == evidence) & (col("needs_review") == is_blocked))
    )

    # Pivot to one column per gate: its needs_review flag if it already passed, or null if it still needs checking.
    passed_pivot = (
        valid_audit_df.filter(col("state") == "passed")
        .groupBy("workspace_id", "run_id")
        .pivot("gate", list(ARTIFACTS))
    )
    workspaces_df = materialize(
        get_workspace_runs(tables).join(
            passed_pivot.agg(F.max("needs_review")), ["workspace_id", "run_id"], "left"
        )
    )
    findings_df = _with_findings(
        tables, workspaces_df, data_drift_df, output_dir
    ).withColumn("data", lit(is_blocked))
    states_df = materialize(_build_gate_states(findings_df))

    requests_df = states_df.filter(col("state") == "waiting").select(_GATE_KEYS)
    AppendOnlyTable(
        spark, f"{output_dir}/review_requests", requests_df.schema, file_format="json"
    ).append_new(requests_df, _GATE_KEYS)
    changed_df = states_df.join(valid_audit_df, [*_GATE_KEYS, "state"], "left_anti")
    audit_columns = {
        "evidence": when(is_data_gate, evidence),
        "pass_no": lit(len(audit_table.batches()) + 1),
    }
    audit_table.append(changed_df.withColumns(audit_columns))
    return states_df


def _with_findings(
    tables: InputTables,
    workspaces_df: DataFrame,
    data_drift_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write drift reports for the pending gates, in gate order, and fill in missing code and docs findings."""
    is_pending = workspaces_df.agg(
        *[bool_or(col(gate).isNull()).alias(gate) for gate in ARTIFACTS]
    ).first()
    # Gates pass in order, so a workspace with a pending code gate also has a pending docs gate.
    pending_df = workspaces_df.filter(col("docs").isNull())
    changes_df = (
        materialize(diff_model_files(tables, pending_df))
        if is_pending["docs"]
        else None
    )
    if is_pending["code"]:
        report_code_drift(
            pending_df.filter(col("code").isNull()), changes_df, output_dir
        )
    if is_pending["data"]:
        report_data_drift(data_drift_df, output_dir)
    if not is_pending["docs"]:
        return workspaces_df

    docs_drift_df = report_docs_drift(
        docs_drift(tables, pending_df, changes_df), output_dir
    )
    return (
        workspaces_df.join(summarize_code_drift(changes_df), "workspace_id", "left")
        .join(docs_drift_df.select("workspace_id", "has_drift"), "workspace_id", "left")
        .withColumns(
            {
                "code": coalesce("code", "is_blocking", lit(False)),
                "docs": coalesce("docs", "has_drift"),
            }
        )
    )


def _build_gate_states(workspaces_df: DataFrame) -> DataFrame:
    gate_structs = [
        struct(
            lit(gate_no).alias("gate_no"),
            lit(gate).alias("gate"),
            "run_id",
            col(gate).alias("needs_review"),
            col(f"{gate}_approved").alias("is_approved"),
        )
        for gate_no, gate in enumerate(ARTIFACTS, start=1)
    ]
    is_waiting = col("needs_review") & ~col("is_approved")
    prior_gates_window = (
        Window.partitionBy("workspace_id")
        .orderBy("gate_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = first_match(
        [
            (bool_or(is_waiting).over(prior_gates_window), "not_reached"),
            (is_waiting, "waiting"),
        ],
        "passed",
    )
    return workspaces_df.select(
        "workspace_id", inline(array(*gate_structs))
    ).withColumn("state", state)
