"""Account, capital and customer data marts for reporting tools."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from riskloom.plans.master import to_master, value_accounts
from riskloom.sources.schemas import PARAMETERS_FEED, RUN, STRESS_FEED, TREASURY_FEED
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.sinks import RunPartitionedTable
from riskloom.sources.tables import InputTables

# Output columns of the two account-level marts.
ACCOUNT_MART_COLUMNS = """
    run_timestamp date_of_portfolio account_id number_id account_type account_source customer_id
    account_balance account_principal available_balance credit_limit interest_accrued
    interest_rate annual_rate transfer_rate transfer_spread
    pd lgd expected_credit_loss stage_of_ecl impaired_flag exposure_at_default risk_weight total_rwa capital_charge
    exposure_group portfolio_segment customer_tier risk_grade risk_class
    rate_bucket liquidity_bucket arrears_bucket funding_source stable_funding_flag vintage geographic_region currency
""".split()
CAPITAL_MART_COLUMNS = """
    run_timestamp date_of_portfolio account_id customer_id account_type
    exposure_group exposure_at_default exposure_class exposure_sub_class
    risk_weight on_bal_rwa off_bal_rwa total_rwa capital_charge capital_buffer_impact
    regulatory_pd regulatory_lgd basel_expected_loss regulatory_asset_class asset_class_advanced lvr_source
    stress_adjusted_pd stress_adjusted_lgd stress_loss_estimate stress_scenario_flag
    risk_grade risk_class geographic_region vintage
""".split()


def account_mart(master: DataFrame) -> DataFrame:
    return master.select(ACCOUNT_MART_COLUMNS)


def capital_mart(master: DataFrame) -> DataFrame:
    return master.select(CAPITAL_MART_COLUMNS)


def customer_mart(master: DataFrame) -> DataFrame:
    """Aggregate accounts by customer and run.

    Also groups by tier, risk segment and region. These vary by account, so a customer can have several rows per run.
    """
    customer_keys = [RUN, "date_of_portfolio", "customer_id"]
    dimensions = ["customer_tier", "customer_risk_segment", "geographic_region"]
    measures = {
        "total_accounts": count("*"),
        "total_balance": F.sum("account_balance"),
        "total_principal": F.sum("account_principal"),
        "total_ead": F.sum("exposure_at_default"),
        "total_ecl": F.sum("expected_credit_loss"),
        "total_rwa": F.sum("total_rwa"),
        "total_capital_charge": F.sum("capital_charge"),
        "total_interest_accrued": F.sum("interest_accrued"),
        "average_pd": avg("pd"),
        "average_lgd": avg("lgd"),
        "average_interest_rate": avg("interest_rate"),
        "highest_risk_grade": F.max("risk_grade"),
        "highest_stage": F.max("stage_of_ecl"),
        "impaired_accounts": count_if(col("impaired_flag") == "Y"),
    }
    totals_df = master.groupBy(*customer_keys, *dimensions).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return totals_df.select(*customer_keys, *measures, *dimensions)


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_account_summary": account_mart,
    "mart_capital_summary": capital_mart,
    "mart_customer_summary": customer_mart,
}


def refresh_mart(tables: InputTables, name: str, output_dir: str | None) -> DataFrame:
    """Build a mart directly from the raw tables, overwrite only the run partitions in ``tables``, and read it back."""
    feeds = (
        (PARAMETERS_FEED, TREASURY_FEED, STRESS_FEED)
        if MARTS[name] is capital_mart
        else (PARAMETERS_FEED, TREASURY_FEED)
    )
    mart_df = MARTS[name](to_master(value_accounts(tables, feeds=feeds, ranked=False)))
    mart_table = RunPartitionedTable(
        tables.spark,
        f"{output_dir or create_scratch_dir(tables.spark, 'marts')}/{name}",
    )
    mart_table.write(mart_df)
    return mart_table.read(mart_df.schema)


def mart_account_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Publish each account's balances, pricing, credit loss and segments."""
    return refresh_mart(
        InputTables(spark, data_dir, runs), "mart_account_summary", output_dir
    )


def mart_capital_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Publish each account's risk-weighted assets, regulatory loss and stress results."""
    return refresh_mart(
        InputTables(spark, data_dir, runs), "mart_capital_summary", output_dir
    )


def mart_customer_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Publish each customer's totals, average risk and highest ECL stage across all products."""
    return refresh_mart(
        InputTables(spark, data_dir, runs), "mart_customer_summary", output_dir
    )
