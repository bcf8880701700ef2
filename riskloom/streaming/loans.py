"""Streaming jobs for loan valuation and transfer pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.plans import valuation
from riskloom.sources.schemas import (
    JOIN_KEY,
    LOAN_TABLES,
    PARAMETERS_FEED,
    RUN,
    SCHEMAS,
    TREASURY_FEED,
    to_ddl,
    get_feed_column_aliases,
)
from riskloom.sources.scratch import ScratchTables, create_scratch_dir
from riskloom.sources.sinks import UpsertTable, AppendOnlyTable
from riskloom.sources.tables import (
    InputTables,
    union_by_name,
    join_feed,
    deduplicate_accounts,
)
from riskloom.streaming.batches import BatchKeys, read_account_stream, process_available

_LOSS_INPUT_COLUMNS = """
    account_id run_timestamp is_loan account_source customer_id date_of_portfolio date_of_origination date_of_settlement
    account_balance market_value interest_rate credit_score collateral_category amortization_type
    arrears_amount arrears_days
""".split()
_LOSSES_SCHEMA = """
    run_timestamp string, account_id bigint, customer_id bigint,
    exposure_at_default double, pd double, lgd double, expected_credit_loss double, stage_of_ecl int
"""
_PRICES_SCHEMA = """
    run_timestamp string, account_id bigint,
    interest_rate_type string, transfer_rate double, transfer_spread double, funding_cost_rate double
"""


def stream_loan_ecl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new loan's expected credit loss to ``loan_ecl`` exactly once, and return that table."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "stream")
    ecl_table = AppendOnlyTable(
        spark, f"{output_dir}/loan_ecl", StructType.fromDDL(_LOSSES_SCHEMA), [RUN]
    )

    def append_batch_ecl(batch_df: DataFrame, batch_no: int) -> None:
        batch_keys = BatchKeys(batch_df)
        new_loans_df = deduplicate_accounts(batch_df).join(
            batch_keys.earlier_rows(ecl_table, batch_no), JOIN_KEY, "left_anti"
        )
        enriched_df = join_feed(
            new_loans_df, batch_keys.narrow(tables.feed(PARAMETERS_FEED))
        )
        ecl_table.append(
            valuation.derive(enriched_df, *valuation.CREDIT_LOSS), batch_no
        )

    stream_df = read_account_stream(tables, LOAN_TABLES, files_per_batch)
    process_available(
        stream_df.select(_LOSS_INPUT_COLUMNS), append_batch_ecl, ecl_table.path
    )
    return ecl_table.read()


def _merge_accounts_and_rates(df: DataFrame) -> DataFrame:
    """Deduplicate and merge matching loan and treasury rows in a single aggregation by account and run."""
    return df.groupBy(JOIN_KEY).agg(
        *[F.max(name).alias(name) for name in df.drop(*JOIN_KEY).columns]
    )


def _is_matched() -> Column:
    return col("is_loan").isNotNull() & col("has_rates").isNotNull()


def unmatched_rows(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the state table of unmatched loan and treasury rows. Upserting a matched row removes its key."""
    rates_ddl = to_ddl(
        {
            name: SCHEMAS[TREASURY_FEED][name]
            for name in (*JOIN_KEY, *get_feed_column_aliases(TREASURY_FEED))
        }
    )
    schema = StructType.fromDDL(
        f"{rates_ddl}, interest_rate double, is_loan boolean, has_rates boolean"
    )
    path = f"{output_dir}/unmatched_rows"
    return UpsertTable(
        spark,
        path,
        schema,
        JOIN_KEY,
        lambda df: _merge_accounts_and_rates(df).filter(~_is_matched()),
    )


def stream_transfer_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each loan to ``priced_loans`` once both it and its treasury row have arrived, and return that table.

    Whichever side arrives first is buffered in ``unmatched_rows`` until its match arrives.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "stream")
    loans_df = read_account_stream(tables, LOAN_TABLES, files_per_batch).select(
        *JOIN_KEY, "interest_rate", "is_loan"
    )
    rates_df = tables.stream(TREASURY_FEED, files_per_batch).selectExpr(
        *JOIN_KEY, *get_feed_column_aliases(TREASURY_FEED), "true AS has_rates"
    )
    unmatched_table = unmatched_rows(spark, output_dir)
    priced_table = AppendOnlyTable(
        spark, f"{output_dir}/priced_loans", StructType.fromDDL(_PRICES_SCHEMA), [RUN]
    )

    def price_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_keys = BatchKeys(batch_df)
        buffered_df = unmatched_table.read(batch_no, batch_keys.narrow).withColumn(
            "has_waited", lit(True)
        )
        merged_df = _merge_accounts_and_rates(
            union_by_name([batch_df.withColumn("is_news", lit(True)), buffered_df])
        ).filter("is_news")
        with ScratchTables(spark) as scratch:
            unpriced_df = scratch.table(
                merged_df.join(
                    batch_keys.earlier_rows(priced_table, batch_no),
                    JOIN_KEY,
                    "left_anti",
                )
            )
            needs_state_update = _is_matched() == col("has_waited").isNotNull()
            unmatched_table.upsert(unpriced_df.filter(needs_state_update), batch_no)
            priced_table.append(
                valuation.derive(
                    unpriced_df.filter(_is_matched()), valuation.transfer_pricing
                ),
                batch_no,
            )

    process_available(
        union_by_name([loans_df, rates_df]), price_batch, priced_table.path
    )
    return priced_table.read()
