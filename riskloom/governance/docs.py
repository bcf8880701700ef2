"""Detect drift of generated documentation from its approved version and publish approved versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.governance import catalog
from riskloom.governance.approvals import (
    RELEASE_DESK,
    SignOff,
    get_granted_approvals,
    get_workspace_runs,
)
from riskloom.governance.archive import VERSION_KEYS, select_generated_files
from riskloom.governance.code import diff_model_files
from riskloom.governance.snapshots import (
    COMPARISON_KEYS,
    select_compared_snapshots,
    compare_hashes,
    get_comparison_runs,
    current_and_baseline_hashes,
)
from riskloom.operators.skew import adaptive_skew_join, repartition_for_compute
from riskloom.sources.named_files import write_files
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import UpsertTable, AppendOnlyTable, write_report
from riskloom.sources.tables import InputTables, union_by_name

DOCUMENT_PATHS = {
    "catalog": "target/catalog.json",
    "semantic_manifest": "target/semantic_manifest.json",
}


def _read_document_files(tables: InputTables) -> DataFrame:
    return tables.read("workspace_files").filter(
        col("file_path").isin(*DOCUMENT_PATHS.values())
    )


def _pivot_documents(document_files: DataFrame, group_keys: list[str]) -> DataFrame:
    """Pivot to one row per snapshot, with a column for each of its two documents."""
    content_cols = [
        F.max(when(col("file_path") == path, col("file_content"))).alias(name)
        for name, path in DOCUMENT_PATHS.items()
    ]
    return document_files.groupBy(group_keys).agg(*content_cols)


def _parse_text_columns(
    df: DataFrame, text_cols: Sequence[str], parse_fn: Callable, result_ddl: str
) -> DataFrame:
    """Replace ``text_cols`` with the parsed column defined by ``result_ddl``. Each distinct input is parsed once."""
    content_key = concat(*[coalesce(sha2(name, 256), lit("-")) for name in text_cols])
    keyed = materialize(df.withColumn("content", content_key))
    deduplicated = repartition_for_compute(
        keyed.select("content", *text_cols).dropDuplicates(["content"]), "content"
    )
    parsed = deduplicated.mapInArrow(
        catalog.make_batch_parser(parse_fn, result_ddl), f"content string, {result_ddl}"
    )
    return adaptive_skew_join(keyed.drop(*text_cols), parsed, ["content"]).drop(
        "content"
    )


def docs_drift(
    tables: InputTables, runs: DataFrame, code_changes: DataFrame
) -> DataFrame:
    """Return the docs drift status of each workspace in ``runs``. Only the current and baseline snapshots are parsed.

    Documentation is generated from the code, so differences without a code change are suppressed as noise.
    """
    comparison_runs = get_comparison_runs(runs, "docs")
    snapshots = _pivot_documents(
        select_compared_snapshots(_read_document_files(tables), comparison_runs),
        [*COMPARISON_KEYS, "is_current"],
    )
    status_inputs = [
        comparison_runs,
        _parse_text_columns(
            snapshots, list(DOCUMENT_PATHS), catalog.documentation_hash, "hash string"
        ),
        code_changes.select(
            "workspace_id", (col("change") != "unchanged").alias("code_changed")
        ),
    ]
    workspaces = (
        union_by_name(status_inputs)
        .groupBy("workspace_id")
        .agg(
            F.max("run_id").alias("run_id"),
            F.max("baseline_run_id").alias("baseline_run_id"),
            *current_and_baseline_hashes(),
            count_if("code_changed").alias("changed_files"),
        )
    )
    current_hash = col("current_hash")
    baseline_hash = col("baseline_hash")
    status = first_match(
        [
            (col("changed_files") == 0, "suppressed"),
            (current_hash.isNull(), "unreadable"),
            (baseline_hash.isNull(), "bootstrap"),
            (current_hash != baseline_hash, "drift"),
        ],
        "stable",
    )
    drift = workspaces.withColumns(
        {"status": status, "has_drift": ~status.isin("suppressed", "stable")}
    )
    return drift.filter(col("run_id").isNotNull()).drop("changed_files")


def report_docs_drift(drift: DataFrame, output_dir: str) -> DataFrame:
    """Write a JSON report per workspace and run, upsert each workspace's latest checked run, and return the report."""
    report = write_report(
        drift.withColumn("is_unreadable", col("current_hash").isNull()),
        f"{output_dir}/docs_drift",
    )
    checked_runs = report.select(VERSION_KEYS)
    UpsertTable(
        drift.sparkSession,
        f"{output_dir}/latest_docs_check",
        checked_runs.schema,
        ["workspace_id"],
    ).upsert(checked_runs)
    return report.drop("is_unreadable")


def docs_drift_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect semantic changes in each workspace's documentation. Unreadable files do not affect other workspaces."""
    tables = InputTables(spark, data_dir)
    runs = materialize(get_workspace_runs(tables))
    drift = docs_drift(tables, runs, diff_model_files(tables, runs))
    return report_docs_drift(
        drift, output_dir or create_scratch_dir(spark, "governance")
    )


def docs_entry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documented models and sources added, changed or deleted since the approved baseline."""
    tables = InputTables(spark, data_dir)
    catalogs = tables.read("workspace_files").filter(
        col("file_path") == DOCUMENT_PATHS["catalog"]
    )
    snapshots = select_compared_snapshots(
        catalogs, get_comparison_runs(get_workspace_runs(tables), "docs")
    )
    current, baseline = (
        F.max(when(col("is_current") == flag, col("file_content")))
        for flag in (True, False)
    )
    pairs = snapshots.groupBy(COMPARISON_KEYS).agg(
        current.alias("now"), baseline.alias("then")
    )
    changed_catalogs = pairs.filter(~col("now").eqNullSafe(col("then"))).unpivot(
        COMPARISON_KEYS, ["now", "then"], "side", "text"
    )
    result_ddl = (
        "entries array<struct<section: string, entry_id: string, hash: string>>"
    )
    entries = _parse_text_columns(
        changed_catalogs, ["text"], catalog.entry_hashes, result_ddl
    ).select(
        *COMPARISON_KEYS, (col("side") == "now").alias("is_current"), inline("entries")
    )
    return compare_hashes(entries, ["section", "entry_id"]).filter(
        col("change") != "unchanged"
    )


def approve_docs(
    tables: InputTables, output_dir: str, sign_off: SignOff, approve: bool = False
) -> DataFrame:
    """Publish drifted documentation that is not yet approved, and return the index of latest versions.

    Files are written first, with their original names and content, followed by the ``docs_baselines`` ledger and
    then ``docs_index``. The index therefore never points to missing files, and each step is idempotent. Without
    ``approve``, this is a dry run that returns the resulting index without writing anything.
    """
    spark = tables.spark
    runs = materialize(get_workspace_runs(tables))
    unapproved_runs = runs.filter(~col("docs_approved"))
    pending_runs = docs_drift(
        tables, unapproved_runs, diff_model_files(tables, unapproved_runs)
    ).filter(col("status").isin("drift", "bootstrap"))
    hashes = pending_runs.select(*VERSION_KEYS, col("current_hash").alias("docs_hash"))
    hashed_files = adaptive_skew_join(
        _read_document_files(tables), hashes, VERSION_KEYS
    )
    versions = materialize(
        _pivot_documents(hashed_files, [*VERSION_KEYS, "docs_hash"]).withColumns(
            sign_off.columns()
        )
    )

    ledger = AppendOnlyTable(spark, f"{output_dir}/docs_baselines", versions.schema)
    index = _build_version_index(
        get_granted_approvals(tables).filter(col("artifact") == "docs"),
        ledger.read(),
        versions,
    )
    if not approve:
        return index
    unpublished = versions.select(VERSION_KEYS).join(
        ledger.read(), VERSION_KEYS, "left_anti"
    )
    new_files = adaptive_skew_join(
        select_generated_files(_read_document_files(tables)), unpublished, VERSION_KEYS
    )
    write_files(new_files, f"{output_dir}/published_docs")
    ledger.append_new(versions, VERSION_KEYS)
    index_table = UpsertTable(
        spark, f"{output_dir}/docs_index", index.schema, ["workspace_id"]
    )
    index_table.upsert(index)
    return index_table.read()


def _build_version_index(
    approvals: DataFrame, published: DataFrame, new_versions: DataFrame
) -> DataFrame:
    existing_dfs = [
        df.select(*VERSION_KEYS, "approved_at", lit(False).alias("is_new"))
        for df in (approvals, published)
    ]
    new_df = new_versions.select(
        *VERSION_KEYS, "approved_at", lit(True).alias("is_new"), "docs_hash"
    )
    latest = F.max(struct("is_new", "approved_at", "run_id", "docs_hash"))
    return (
        union_by_name([*existing_dfs, new_df])
        .groupBy("workspace_id")
        .agg(
            latest["run_id"].alias("published_run_id"),
            latest["is_new"].alias("newly_approved"),
            latest["docs_hash"].alias("docs_hash"),
            count_distinct("run_id").alias("versions"),
        )
    )


def docs_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all drifted documentation on behalf of the release desk, and return the index of latest versions."""
    return approve_docs(
        InputTables(spark, data_dir),
        create_scratch_dir(spark, "governance"),
        RELEASE_DESK,
        approve=True,
    )
