"""Incremental warehouse build: four staging tables, the master table and three marts.

Each table checkpoints its source row counts per run. Raw tables are append-only, so a run is stale
if and only if those counts have changed: either the run is new or it has late-arriving rows.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count_distinct, lit
from pyspark.sql.types import StructType

from riskloom.plans.marts import MARTS
from riskloom.plans.master import staging_columns, to_master, value_accounts
from riskloom.session import run_concurrently, create_small_df
from riskloom.sources import files
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    FEEDS,
    RAW_TABLES,
    RUN,
    require_declared_schema,
)
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.sinks import RunPartitionedTable
from riskloom.sources.tables import (
    InputTables,
    source_table,
    union_by_name,
    union_accounts,
)

log = logging.getLogger(__name__)

STAGING_TABLES = {f"stg_{name}": name for name in ACCOUNT_TABLES}
MASTER_TABLE = "master_accounts"
WAREHOUSE_TABLES = (*STAGING_TABLES, MASTER_TABLE, *MARTS)
# The warehouse stores most values two to four times, which justifies stronger compression than the default.
COMPRESSION = "zstd"

_SUMMARY_SCHEMA = "table_name string, run_timestamp string, row_count bigint, customers bigint, total_ead double"

# Run -> raw table name -> row count.
SourceRowCounts = Mapping[str, Mapping[str, int]]


class WarehouseTable:
    """A table partitioned by run, with a checkpoint file that tracks its schema and completed runs."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.name = name
        self._spark = spark
        path = (
            f"{output_dir}/staging/table={name}"
            if name in STAGING_TABLES
            else f"{output_dir}/{name}"
        )
        self._rows = RunPartitionedTable(spark, path, compression=COMPRESSION)
        self._record_path = f"{output_dir}/_progress/{name}.json"
        try:
            self._record = json.loads(files.read_text(spark, self._record_path))
        except json.JSONDecodeError:
            # Treat a missing or truncated checkpoint as having no completed runs.
            self._record = {"schema": None, "runs": {}}

    @property
    def finished_runs(self) -> list[str]:
        return sorted(self._record["runs"])

    def out_of_date(self, source_counts: SourceRowCounts) -> SourceRowCounts:
        """Return the new or stale runs, each with the current row counts of this table's sources."""
        account_tables = (
            [STAGING_TABLES[self.name]]
            if self.name in STAGING_TABLES
            else ACCOUNT_TABLES
        )
        current_counts = {
            run: {name: counts.get(name, 0) for name in (*account_tables, *FEEDS)}
            for run, counts in source_counts.items()
            if any(name in counts for name in account_tables)
        }
        return {
            run: counts
            for run, counts in current_counts.items()
            if self._record["runs"].get(run) != counts
        }

    @contextmanager
    def replacing(self, runs: SourceRowCounts, schema: StructType) -> Iterator[None]:
        """Mark ``runs`` as incomplete on entry, and as complete only if the block succeeds."""
        other_runs = {
            run: counts
            for run, counts in self._record["runs"].items()
            if run not in runs
        }
        self._save(schema, other_runs)
        yield
        self._save(schema, {**other_runs, **runs})
        log.info("Built %s for %s", self.name, ", ".join(sorted(runs)))

    def write(self, df: DataFrame, runs: SourceRowCounts) -> None:
        with self.replacing(runs, df.schema):
            self._rows.write(df.filter(col(RUN).isin(*runs)))

    def read(self) -> DataFrame:
        """Read rows from completed runs only."""
        df = self._rows.read(StructType.fromJson(self._record["schema"]))
        return df.filter(col(RUN).isin(self.finished_runs))

    def _save(self, schema: StructType, runs: SourceRowCounts) -> None:
        self._record = {"schema": schema.jsonValue(), "runs": runs}
        files.write_text(self._spark, self._record_path, json.dumps(self._record))


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    select: Sequence[str] = WAREHOUSE_TABLES,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally build the selected tables and their dependencies for the given runs (all by default).

    Returns control totals per table and run: row count, distinct customers and total exposure.
    """
    unknown = sorted(set(select) - set(WAREHOUSE_TABLES))
    if unknown:
        raise ValueError(f"Unknown warehouse tables: {', '.join(unknown)}")
    required = (
        set(select)
        if set(select) <= set(STAGING_TABLES)
        else {*select, *STAGING_TABLES, MASTER_TABLE}
    )
    tables, output_dir = InputTables(
        spark, data_dir, runs
    ), output_dir or create_scratch_dir(spark, "warehouse")
    warehouse = {
        name: WarehouseTable(spark, output_dir, name)
        for name in WAREHOUSE_TABLES
        if name in required
    }
    source_counts = _validate_and_count_sources(tables)
    pending = {
        name: stale
        for name, table in warehouse.items()
        if (stale := table.out_of_date(source_counts))
    }

    if pending_staging := {
        warehouse[name]: stale
        for name, stale in pending.items()
        if name in STAGING_TABLES
    }:
        _write_staging(tables, output_dir, pending_staging)
    if MASTER_TABLE in pending:
        warehouse[MASTER_TABLE].write(
            _build_master_from_staging(tables, warehouse), pending[MASTER_TABLE]
        )
    marts = {
        name: build_mart(warehouse[MASTER_TABLE].read())
        for name, build_mart in MARTS.items()
        if name in pending
    }
    run_concurrently(
        spark,
        [
            partial(warehouse[name].write, df, pending[name])
            for name, df in marts.items()
        ],
    )
    return _compute_control_totals(
        spark, [table for table in warehouse.values() if table.finished_runs]
    )


def _validate_and_count_sources(tables: InputTables) -> SourceRowCounts:
    """Validate the raw tables against their declared schemas and count their rows per run."""
    raw_dfs = tables.as_stored(RAW_TABLES)
    for name, df in raw_dfs.items():
        require_declared_schema(df, name)
    tagged_df = union_by_name(
        df.select(RUN, lit(name).alias("table_name")) for name, df in raw_dfs.items()
    )
    source_counts: dict[str, dict[str, int]] = {}
    for run, name, count in tagged_df.groupBy(RUN, "table_name").count().collect():
        source_counts.setdefault(run, {})[name] = count
    return source_counts


def _write_staging(
    tables: InputTables,
    output_dir: str,
    pending: Mapping[WarehouseTable, SourceRowCounts],
) -> None:
    """Value and write all pending staging tables in one job, so each feed is shuffled once instead of four times.

    The files therefore share one schema, and each table reads only the columns for its own product.
    """
    runs = sorted({run for table_runs in pending.values() for run in table_runs})
    valued_df = value_accounts(
        InputTables(tables.spark, tables.folder, runs),
        [STAGING_TABLES[table.name] for table in pending],
    )
    schemas = {
        table: valued_df.selectExpr(staging_columns(STAGING_TABLES[table.name])).schema
        for table in pending
    }
    columns = dict.fromkeys(
        name for schema in schemas.values() for name in schema.names
    )
    staging_df = valued_df.withColumn(
        "table", concat(lit("stg_"), source_table())
    ).selectExpr("`table`", *columns)
    target_partitions = [
        f"{table.name}/{run}"
        for table, table_runs in pending.items()
        for run in table_runs
    ]
    with ExitStack() as stack:
        for table, table_runs in pending.items():
            stack.enter_context(table.replacing(table_runs, schemas[table]))
        staging = RunPartitionedTable(
            tables.spark, f"{output_dir}/staging", compression=COMPRESSION
        )
        staging.write(
            staging_df.filter(concat_ws("/", "table", RUN).isin(target_partitions)),
            within=["table"],
        )


def _build_master_from_staging(
    tables: InputTables, warehouse: Mapping[str, WarehouseTable]
) -> DataFrame:
    staging_dfs = {
        source: warehouse[name].read()
        for name, source in STAGING_TABLES.items()
        if warehouse[name].finished_runs
    }
    if len(staging_dfs) < len(STAGING_TABLES):
        # Use an empty DataFrame for products with no accounts so their columns stay in the schema.
        empty_df = value_accounts(InputTables(tables.spark, tables.folder, runs=[]))
        staging_dfs = {
            source: empty_df.select(staging_columns(source))
            for source in ACCOUNT_TABLES
        } | staging_dfs
    return to_master(union_accounts(staging_dfs))


def _compute_control_totals(
    spark: SparkSession, built_tables: Sequence[WarehouseTable]
) -> DataFrame:
    def read_exposures(table: WarehouseTable) -> DataFrame:
        df = table.read()
        ead_column = "total_ead" if "total_ead" in df.columns else "exposure_at_default"
        return df.select(
            lit(table.name).alias("table_name"),
            RUN,
            "customer_id",
            col(ead_column).alias("ead"),
        )

    if not built_tables:
        return create_small_df(spark, [], _SUMMARY_SCHEMA)
    # Count distinct customers separately; a combined aggregation would shuffle partial totals for every customer.
    keys = ["table_name", RUN]
    grouped = union_by_name(map(read_exposures, built_tables)).groupBy(keys)
    totals_df = grouped.agg(
        F.count("*").alias("row_count"), F.sum("ead").alias("total_ead")
    )
    customer_counts_df = grouped.agg(count_distinct("customer_id").alias("customers"))
    return totals_df.join(customer_counts_df, keys).select(
        *keys, "row_count", "customers", "total_ead"
    )
