"""Detect drift of the account tables from their approved CSV baselines and attest their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    upper,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import matching_condition_names
from riskloom.governance.approvals import RELEASE_DESK, SignOff
from riskloom.quality.history import (
    ALERT_VARIANCE,
    classify_drift,
    list_runs,
    row_variance,
)
from riskloom.quality.profiles import fields_with_nulls, build_manifests
from riskloom.sources.load import normalize_header, read_headers, split_lines
from riskloom.sources.schemas import ACCOUNT_TABLES, RUN
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable, RunPartitionedTable, write_report
from riskloom.sources.tables import InputTables

_FIELD_LIST_COLUMNS = ["fields_added", "fields_removed", "nulls_introduced"]


def _over_run_window(agg_expr: Column) -> Column:
    """Apply an aggregate over a window partitioned by run. Each run has one manifest per account table."""
    return agg_expr.over(Window.partitionBy(RUN))


def manifest_hash() -> Column:
    """Return a combined hash of a run's manifests. Wall-clock time is excluded to keep the hash deterministic."""
    manifest = struct(
        "table_name", "row_count", sort_array("fields").alias("fields"), "content_hash"
    )
    return sha2(to_json(sort_array(_over_run_window(collect_list(manifest)))), 256)


def _build_baseline_profiles(
    lines: DataFrame, columns: dict[str, list[str]]
) -> DataFrame:
    """Profile each table: the union of its files' fields, its well-formed row count and its ``columns`` with nulls."""
    headers = read_headers(lines).select(
        "table_name", explode_outer("names").alias("name")
    )
    fields = headers.groupBy("table_name").agg(
        collect_set("name").alias("baseline_fields")
    )
    parsed_lines = split_lines(lines, columns)
    valid_count = count_if("is_well_formed")
    has_nulls = {
        normalize_header(name): F.count(name) < valid_count
        for names in columns.values()
        for name in names
    }
    counts = parsed_lines.groupBy("table_name").agg(
        valid_count.alias("baseline_rows"),
        matching_condition_names(has_nulls).alias("baseline_nulls"),
    )
    return fields.join(counts, "table_name", "left")


def data_drift(tables: InputTables) -> DataFrame:
    """Compare the latest run of each account table with its baseline."""
    latest_run_ids = list_runs(tables)[-1:]
    current_tables = InputTables(tables.spark, tables.folder, latest_run_ids).as_stored(
        ACCOUNT_TABLES
    )
    baselines = _build_baseline_profiles(
        tables.read("baseline_lines"),
        {name: df.columns for name, df in current_tables.items()},
    )

    def normalize_names(names: Column) -> Column:
        return transform(names, lambda name: upper(translate(name, "_", "")))

    current_fields = normalize_names(col("fields.field_name"))
    baseline_fields = coalesce("baseline_fields", array())
    non_null_fields = array_except(baseline_fields, coalesce("baseline_nulls", array()))
    comparison = (
        build_manifests(current_tables, per_run=False, hashed=True)
        .join(baselines, "table_name", "left")
        .fillna({"baseline_rows": 0})
        .withColumns(
            {
                RUN: lit(max(latest_run_ids, default="")),
                "current_rows": col("row_count"),
                "row_variance": row_variance(col("row_count"), col("baseline_rows")),
                "fields_added": sort_array(
                    array_except(current_fields, baseline_fields)
                ),
                "fields_removed": sort_array(
                    array_except(baseline_fields, current_fields)
                ),
                "nulls_introduced": sort_array(
                    array_intersect(
                        normalize_names(fields_with_nulls()), non_null_fields
                    )
                ),
            }
        )
    )
    issues = {name: size(name) > 0 for name in _FIELD_LIST_COLUMNS} | {
        "no_baseline": col("baseline_fields").isNull(),
        "row_variance": col("row_variance") > ALERT_VARIANCE,
    }
    return (
        materialize(comparison)
        .withColumns(
            {
                "issues": matching_condition_names(issues),
                "verdict": classify_drift(
                    issues["fields_added"] | issues["fields_removed"]
                ),
            }
        )
        .withColumns(
            {
                "run_blocked": _over_run_window(bool_or(col("verdict") == "block")),
                "manifest_hash": manifest_hash(),
            }
        )
    )


def report_data_drift(drift: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``data_drift`` JSON report and return its findings."""
    report = write_report(
        drift.drop("row_count", "baseline_fields", "baseline_nulls"),
        f"{output_dir}/data_drift",
    )
    return report.select(
        "table_name",
        "baseline_rows",
        "current_rows",
        "row_variance",
        *_FIELD_LIST_COLUMNS,
        "verdict",
        "run_blocked",
    )


def data_drift_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare row counts, fields and nulls of the latest account tables with their approved CSV baselines."""
    return report_data_drift(
        data_drift(InputTables(spark, data_dir)),
        output_dir or create_scratch_dir(spark, "governance"),
    )


def attest_data(
    tables: InputTables, output_dir: str, sign_off: SignOff, approve: bool = False
) -> DataFrame:
    """Fingerprint each run's account tables and write its manifest as JSON.

    With ``approve``, fingerprints that are not yet attested are appended to the ``data_attestations`` ledger.
    """
    manifests = build_manifests(tables.as_stored(ACCOUNT_TABLES), hashed=True)
    manifests = materialize(manifests.withColumn("manifest_hash", manifest_hash()))
    RunPartitionedTable(tables.spark, f"{output_dir}/manifests", "json").write(
        manifests
    )
    if approve:
        attestations = (
            manifests.select(RUN, "manifest_hash")
            .distinct()
            .withColumns(sign_off.columns())
        )
        ledger = AppendOnlyTable(
            tables.spark, f"{output_dir}/data_attestations", attestations.schema
        )
        ledger.append_new(attestations, [RUN, "manifest_hash"])
    null_count = aggregate(
        "fields.null_count", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return manifests.select(
        RUN,
        "table_name",
        "row_count",
        "field_count",
        null_count.alias("null_count"),
        "content_hash",
        "manifest_hash",
    )


def data_attestation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every run's account tables, and attest them on behalf of the release desk."""
    return attest_data(
        InputTables(spark, data_dir),
        create_scratch_dir(spark, "governance"),
        RELEASE_DESK,
        approve=True,
    )
