"""Drift and change detection for the raw tables across runs. The run list is small: one entry per export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    collect_list,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match, matching_condition_names
from riskloom.functions.numeric import fill_null
from riskloom.quality.profiles import fields_with_nulls, build_manifests
from riskloom.session import create_small_df
from riskloom.sources.schemas import ACCOUNT_TABLES, JOIN_KEY, RAW_TABLES, RUN, SCHEMAS
from riskloom.sources.tables import (
    InputTables,
    source_table,
    union_by_name,
    deduplicate_accounts,
)

# Relative row count changes above which a table raises an alert or blocks the run.
ALERT_VARIANCE = 0.05
BLOCK_VARIANCE = 0.2


def row_variance(current_count: Column, previous_count: Column) -> Column:
    return F.abs(current_count - previous_count) / greatest(previous_count, lit(1))


def classify_drift(schema_changed: Column | bool = False) -> Column:
    """Return 'block', 'alert' or 'stable' based on schema changes, ``row_variance`` and ``nulls_introduced``."""
    variance = col("row_variance")
    should_block = (variance > BLOCK_VARIANCE) | schema_changed
    should_alert = (variance > ALERT_VARIANCE) | (size("nulls_introduced") > 0)
    return first_match([(should_block, "block"), (should_alert, "alert")], "stable")


def list_runs(tables: InputTables, names: Sequence[str] = ACCOUNT_TABLES) -> list[str]:
    """Return the distinct runs across the given tables, oldest first."""
    return sorted(
        row[RUN]
        for row in union_by_name(tables.read(name).select(RUN) for name in names)
        .distinct()
        .collect()
    )


def run_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw table against the drift thresholds for each pair of consecutive runs."""
    manifests_df = build_manifests(InputTables(spark, data_dir).as_stored(RAW_TABLES))
    stats_struct = struct("row_count", fields_with_nulls().alias("nulls"))
    run_stats_df = manifests_df.groupBy(RUN).agg(
        map_from_entries(collect_list(struct("table_name", stats_struct))).alias(
            "states"
        )
    )
    # Treat a table missing from a run as having zero rows, so it is also detected as drift.
    table_stats = try_element_at("states", col("table_name"))
    table_stats_df = run_stats_df.withColumn(
        "table_name", explode(lit(list(RAW_TABLES)))
    ).withColumns(
        {
            "current_rows": fill_null(table_stats["row_count"], 0),
            "nulls": coalesce(table_stats["nulls"], array()),
        }
    )
    table_window = Window.partitionBy("table_name").orderBy(RUN)
    previous_count = lag("current_rows").over(table_window)
    comparison_df = table_stats_df.select(
        "table_name",
        RUN,
        lag(RUN).over(table_window).alias("previous_run"),
        previous_count.alias("previous_rows"),
        "current_rows",
        row_variance(col("current_rows"), previous_count).alias("row_variance"),
        sort_array(array_except("nulls", lag("nulls").over(table_window))).alias(
            "nulls_introduced"
        ),
    )
    drift_df = comparison_df.filter(col("previous_run").isNotNull()).withColumn(
        "verdict", classify_drift()
    )
    return drift_df.withColumn(
        "run_blocked", bool_or(col("verdict") == "block").over(Window.partitionBy(RUN))
    )


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added, removed or modified between consecutive runs, with the changed fields."""
    tables = InputTables(spark, data_dir)
    runs = list_runs(tables)
    adjacent_runs = zip(runs, [None, *runs], [*runs[1:], None])
    run_lookup_df = create_small_df(
        spark, adjacent_runs, f"{RUN} string, previous_run string, next_run string"
    )
    tracked_fields = sorted(
        {name for table in ACCOUNT_TABLES for name in SCHEMAS[table]}
        - {*JOIN_KEY, "date_of_portfolio"}
    )

    # Repartition by account so both windows share one shuffle. Deduplication leaves at most one row per account and run.
    accounts = deduplicate_accounts(tables.account_rows().repartition("account_id"))
    window = Window.partitionBy("account_id", "is_loan", "is_business").orderBy(RUN)
    history_df = accounts.withColumns(
        {
            "before": lag(struct(RUN, *tracked_fields)).over(window),
            "seen_next": lead(RUN).over(window),
        }
    )
    is_added = ~col("before")[RUN].eqNullSafe(col("previous_run"))
    is_removed_next = ~col("seen_next").eqNullSafe(col("next_run"))
    changed_fields = matching_condition_names(
        {name: ~col("before")[name].eqNullSafe(col(name)) for name in tracked_fields}
    )

    def build_event(
        run_column: str, previous_run_column: str, change_type: str, fields: Column
    ) -> Column:
        event_columns = {
            RUN: col(run_column),
            "previous_run": col(previous_run_column),
            "change": lit(change_type),
            "changed_fields": fields,
        }
        return struct(*[expr.alias(name) for name, expr in event_columns.items()])

    empty_fields = array().cast("array<string>")
    upsert_event = first_match(
        [
            (is_added, build_event(RUN, "previous_run", "added", empty_fields)),
            (
                size("changed") > 0,
                build_event(RUN, "previous_run", "modified", col("changed")),
            ),
        ]
    )
    delete_event = when(
        is_removed_next, build_event("next_run", RUN, "removed", empty_fields)
    )
    events_df = (
        history_df.join(broadcast(run_lookup_df), RUN)
        .withColumn("changed", changed_fields)
        .select(
            source_table().alias("table_name"),
            "account_id",
            inline(array(upsert_event, delete_event)),
        )
    )
    return events_df.filter(col("previous_run").isNotNull()).select(
        "table_name", RUN, "account_id", "previous_run", "change", "changed_fields"
    )
