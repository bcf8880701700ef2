"""Streaming jobs that maintain control totals per run and the latest state of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, lit, max_by, struct, when
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.sources.schemas import ACCOUNT_TABLES, JOIN_KEY, RUN
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.sinks import UpsertTable, AppendOnlyTable
from riskloom.sources.tables import InputTables, source_table
from riskloom.streaming.batches import BatchKeys, read_account_stream, process_available

_ARRIVALS_SCHEMA = """
    account_id bigint, run_timestamp string, is_loan boolean, is_business boolean,
    account_balance double, copies bigint, is_repeat boolean
"""
_TOTALS_SCHEMA = """
    table_name string, run_timestamp string,
    rows_received bigint, accounts bigint, null_balances bigint, total_balance double
"""
_STATE_COLUMNS = """
    date_of_portfolio account_type customer_id account_balance interest_rate credit_score geographic_region full_name
""".split()


def stream_run_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain control totals per account table and run, and return the latest version.

    Each micro-batch records its accounts in ``arrivals``, then adds them to the previous batch's totals. Both
    writes are keyed by batch number, so a replayed batch is not double-counted.
    """
    output_dir = output_dir or create_scratch_dir(spark, "stream")
    arrivals_table = AppendOnlyTable(
        spark, f"{output_dir}/arrivals", StructType.fromDDL(_ARRIVALS_SCHEMA), [RUN]
    )
    totals_table = AppendOnlyTable(
        spark, f"{output_dir}/run_totals", StructType.fromDDL(_TOTALS_SCHEMA)
    )

    def update_totals(batch_df: DataFrame, batch_no: int) -> None:
        first_arrivals_df = (
            BatchKeys(batch_df)
            .earlier_rows(arrivals_table, batch_no)
            .filter(~col("is_repeat"))
        )
        seen_keys_df = first_arrivals_df.select(*JOIN_KEY, lit(True).alias("is_repeat"))
        value_exprs = [
            first(name).alias(name)
            for name in ("is_loan", "is_business", "account_balance")
        ]
        accounts_df = batch_df.groupBy(JOIN_KEY).agg(
            *value_exprs, count("*").alias("copies")
        )
        arrivals_table.append(
            accounts_df.join(seen_keys_df, JOIN_KEY, "left").fillna(
                {"is_repeat": False}
            ),
            batch_no,
        )

        is_new = ~col("is_repeat")
        increments_df = arrivals_table.read([batch_no]).select(
            source_table().alias("table_name"),
            RUN,
            col("copies").alias("rows_received"),
            is_new.cast("bigint").alias("accounts"),
            (is_new & col("account_balance").isNull())
            .cast("bigint")
            .alias("null_balances"),
            when(is_new, col("account_balance")).alias("total_balance"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in increments_df.columns[2:]]
        totals_table.append(
            increments_df.unionByName(totals_table.read([batch_no - 1]))
            .groupBy("table_name", RUN)
            .agg(*sum_exprs),
            batch_no,
        )

    stream_df = read_account_stream(
        InputTables(spark, data_dir), ACCOUNT_TABLES, files_per_batch
    )
    balances_df = stream_df.select(
        *JOIN_KEY, "is_loan", "is_business", "account_balance"
    )
    process_available(balances_df, update_totals, totals_table.path)
    return totals_table.read(list(totals_table.batches())[-1:])


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each account's latest state and first run. Max and min are unaffected by row order and duplicates."""
    merged_df = states.groupBy("account_id").agg(
        max_by(struct(RUN, *_STATE_COLUMNS), RUN).alias("newest"),
        F.min("first_run").alias("first_run"),
    )
    return merged_df.select("account_id", "first_run", "newest.*")


def stream_current_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming rows into ``current_accounts``, which holds each account's latest row and its first run."""
    stream_df = read_account_stream(
        InputTables(spark, data_dir), ACCOUNT_TABLES, files_per_batch
    )
    states = stream_df.select(
        "account_id", RUN, col(RUN).alias("first_run"), *_STATE_COLUMNS
    )
    path = f"{output_dir or create_scratch_dir(spark, 'stream')}/current_accounts"
    accounts_table = UpsertTable(
        spark, path, states.schema, ["account_id"], _get_latest_states
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        accounts_table.upsert(_get_latest_states(batch_df), batch_no)

    process_available(states, upsert_batch, path)
    return accounts_table.read()
