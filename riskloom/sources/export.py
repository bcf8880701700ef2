"""Export the wide portfolio table as eight CSV extracts for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, expr, length, lit, when
from pyspark.sql.functions import col

from riskloom.session import run_concurrently
from riskloom.sources.schemas import (
    ACCOUNT_TYPES,
    FEEDS,
    RAW_TABLES,
    RUN,
    SCHEMAS,
    get_feed_column_aliases,
)
from riskloom.sources.scratch import checkpoint, create_scratch_dir
from riskloom.sources.sinks import RunPartitionedTable
from riskloom.sources.tables import InputTables, union_by_name


def get_extract_table(
    spark: SparkSession, output_dir: str, name: str
) -> RunPartitionedTable:
    """Return an extract's output table, partitioned by a copy of the run column so the files retain the original."""
    return RunPartitionedTable(spark, f"{output_dir}/{name}", "csv", run_column="run")


def select_extract_rows(portfolio: DataFrame, name: str) -> DataFrame:
    """Select the rows and columns for one extract, skipping columns missing from the portfolio."""
    if name in ACCOUNT_TYPES:
        portfolio = portfolio.filter(col("account_type") == ACCOUNT_TYPES[name])
    column_mapping = {column: column for column in SCHEMAS[name]} | (
        get_feed_column_aliases(name) if name in FEEDS else {}
    )
    available_columns = set(portfolio.columns)
    return portfolio.selectExpr(
        [
            f"{source} AS {column}"
            for column, source in column_mapping.items()
            if source in available_columns
        ]
    )


def export_portfolio(portfolio: DataFrame, output_dir: str) -> DataFrame:
    """Write each extract, overwriting only the portfolio's run partitions, and return the files' control totals."""
    spark = portfolio.sparkSession
    portfolio = checkpoint(portfolio)
    known_type = when(
        col("account_type").isin(*ACCOUNT_TYPES.values()), col("account_type")
    )
    types_by_run = dict(portfolio.groupBy(RUN).agg(collect_set(known_type)).collect())

    def write_extract(name: str) -> DataFrame:
        extract = select_extract_rows(portfolio, name)
        empty_runs = [
            run
            for run, types in types_by_run.items()
            if name not in FEEDS and ACCOUNT_TYPES[name] not in types
        ]
        table = get_extract_table(spark, output_dir, name)
        table.write(extract.withColumn("run", col(RUN)), empty_runs)
        return _compute_row_metrics(table.read(extract.schema), name)

    row_metrics = union_by_name(
        run_concurrently(spark, [partial(write_extract, name) for name in RAW_TABLES])
    )
    return row_metrics.groupBy(RUN, "extract_name").agg(
        count("*").alias("row_count"),
        F.max("column_count").alias("column_count"),
        F.sum("empty_fields").alias("empty_fields"),
        coalesce(F.sum("name_chars"), lit(0)).alias("name_chars"),
    )


def _compute_row_metrics(extract: DataFrame, name: str) -> DataFrame:
    columns = extract.columns
    return extract.select(
        RUN,
        lit(name).alias("extract_name"),
        lit(len(columns)).alias("column_count"),
        expr(" + ".join(f"int({column} IS NULL)" for column in columns)).alias(
            "empty_fields"
        ),
        (length("full_name") if "full_name" in columns else lit(0)).alias("name_chars"),
    )


def extract_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Export the accounts in ``data_dir`` with all their feeds, and return control totals for the files."""
    portfolio = InputTables(spark, data_dir, runs).accounts(*FEEDS)
    return export_portfolio(
        portfolio, output_dir or create_scratch_dir(spark, "extracts")
    )
