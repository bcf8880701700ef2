"""Permanent archive of approved documentation, with one directory of unmodified files per version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, sha2, struct, substr, url_encode
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match
from riskloom.governance.approvals import get_granted_approvals
from riskloom.operators.skew import adaptive_skew_join
from riskloom.sources.named_files import describe_files, write_files
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import UpsertTable, AppendOnlyTable, write_report
from riskloom.sources.tables import InputTables, union_by_name

VERSION_KEYS = ["workspace_id", "run_id"]
_GENERATED_PREFIX = "target/"


def version_folder() -> Column:
    return format_string(
        "workspace_id=%d/run_id=%s", "workspace_id", url_encode("run_id")
    ).alias("folder")


def select_generated_files(snapshots: DataFrame) -> DataFrame:
    """Select files under ``target/`` with their version ``folder`` and relative name, excluding path traversal."""
    path = col("file_path")
    generated_files = snapshots.filter(
        path.startswith(_GENERATED_PREFIX) & ~path.rlike(r"/\.{0,2}(/|\z)")
    )
    file_name = substr(path, lit(len(_GENERATED_PREFIX) + 1)).alias("file_name")
    return generated_files.select(
        *VERSION_KEYS, version_folder(), file_name, col("file_content").alias("content")
    )


def docs_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all approved documentation versions and return the file listing read back from ``docs_archive``.

    A version counts as published only once it is recorded in ``archived_versions``, after its files are written,
    and is then never rewritten. ``latest_docs`` holds each workspace's most recently approved version with files.
    ``archive_problems`` lists versions with no files and files that no longer match their source.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "governance")
    approvals = get_granted_approvals(tables).filter(col("artifact") == "docs")
    versions = materialize(
        approvals.groupBy(VERSION_KEYS).agg(F.max("approved_at").alias("approved_at"))
    )
    sources = adaptive_skew_join(
        select_generated_files(tables.read("workspace_files")),
        versions,
        VERSION_KEYS,
        "left_semi",
    )

    ledger = AppendOnlyTable(
        spark, f"{output_dir}/archived_versions", versions.select(VERSION_KEYS).schema
    )
    pending_files = materialize(
        adaptive_skew_join(sources, ledger.read(), VERSION_KEYS, "left_anti")
    )
    write_files(pending_files, f"{output_dir}/docs_archive")
    ledger.append(pending_files.select(VERSION_KEYS).distinct())
    published = materialize(
        describe_files(
            ledger.read().select("*", version_folder()), f"{output_dir}/docs_archive"
        )
    )

    latest_run_id = F.max(struct("approved_at", "run_id"))["run_id"].alias(
        "latest_run_id"
    )
    latest_versions = (
        adaptive_skew_join(published, versions, VERSION_KEYS)
        .groupBy("workspace_id")
        .agg(latest_run_id)
    )
    index_table = UpsertTable(
        spark, f"{output_dir}/latest_docs", latest_versions.schema, ["workspace_id"]
    )
    index_table.upsert(latest_versions)

    empty_versions = versions.join(
        published.select(VERSION_KEYS).distinct(), VERSION_KEYS, "left_anti"
    ).select(VERSION_KEYS)
    problems = [
        empty_versions.withColumn("problem", lit("no_files")),
        _find_archive_mismatches(published, sources),
    ]
    write_report(union_by_name(problems), f"{output_dir}/archive_problems")
    is_latest = col("run_id").eqNullSafe(col("latest_run_id")).alias("is_latest")
    listing = adaptive_skew_join(
        union_by_name([published, empty_versions]),
        index_table.read(),
        ["workspace_id"],
        "left",
    )
    return listing.select(
        *VERSION_KEYS, "file_name", "byte_count", "file_hash", is_latest
    )


def _find_archive_mismatches(published: DataFrame, sources: DataFrame) -> DataFrame:
    """Find missing or mismatched archive files. Files with a deleted source are retained by design and not reported."""
    join_keys = [*VERSION_KEYS, "file_name"]
    joined = sources.select(*join_keys, sha2("content", 256).alias("source_hash")).join(
        published, join_keys, "left"
    )
    problem = first_match(
        [
            (col("file_hash").isNull(), "missing"),
            (col("file_hash") != col("source_hash"), "differs"),
        ]
    )
    return joined.select(*join_keys, problem.alias("problem")).filter(
        col("problem").isNotNull()
    )
