"""Account-level reports with one row per run and account, covering all accounts or deposits only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import tolerant, valuation
from riskloom.plans.valuation import derive
from riskloom.sources.schemas import (
    FEEDS,
    FEES_FEED,
    KEY,
    PARAMETERS_FEED,
    STRESS_FEED,
    TREASURY_FEED,
    get_feed_column_aliases,
)
from riskloom.sources.tables import InputTables


def select_account_columns(accounts: DataFrame, columns: str) -> DataFrame:
    """Select the run and account key columns, followed by the whitespace-separated ``columns``."""
    return accounts.select(*KEY, *columns.split())


def account_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's parameter, finance, treasury and risk inputs, with nulls where a feed has no match."""
    feed_columns = [
        name
        for feed in (PARAMETERS_FEED, FEES_FEED, TREASURY_FEED, STRESS_FEED)
        for name in get_feed_column_aliases(feed).values()
    ]
    accounts = InputTables(spark, data_dir).accounts(*FEEDS)
    return accounts.select(*KEY, "account_type", *feed_columns).drop(
        "stress_deposit_frequency"
    )


def account_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's age, remaining term and liquidity class as of its portfolio date."""
    return select_account_columns(
        derive(InputTables(spark, data_dir).accounts(), valuation.terms),
        """days_since_origination days_since_settlement days_until_maturity relationship_length_years
        day_of_month vintage term seasoning_months tenor_years liquidity_bucket stable_funding_flag""",
    )


def transfer_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funds transfer price, spread and funding cost rate for each account."""
    return select_account_columns(
        derive(
            InputTables(spark, data_dir).accounts(TREASURY_FEED),
            valuation.transfer_pricing,
        ),
        """transfer_rate transfer_spread basis_calculation irr_calculation expected_return
        liquidity_premium funding_cost_rate""",
    )


def deposit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates, accrued interest and exposure for each deposit, including overdrawn accounts."""
    deposits = InputTables(spark, data_dir).deposits(PARAMETERS_FEED)
    return select_account_columns(
        derive(
            deposits,
            *valuation.EXPOSURE,
            valuation.repayments,
            valuation.total_exposure,
        ),
        """annual_rate daily_rate monthly_rate account_principal total_account_exposure advance_amount
        cashback_amount allocated_cash_collateral interest_accrued interest_not_bought_to_account
        on_balance_exposure_amt exposure_at_default credit_exposure_amount_cashback
        aggregated_monthly_balance average_monthly_balance""",
    )


def deposit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected, stressed and regulatory loss, risk grade and market shocks for each deposit."""
    deposits = InputTables(spark, data_dir).deposits(PARAMETERS_FEED, STRESS_FEED)
    return select_account_columns(
        derive(
            deposits,
            *valuation.STRESSED,
            valuation.regulatory_loss,
            valuation.reporting_classes,
        ),
        """pd lgd expected_credit_loss stress_adjusted_pd stress_adjusted_lgd stress_loss_estimate
        stress_scenario_flag withdrawal_risk regulatory_pd regulatory_lgd basel_expected_loss risk_grade risk_class
        fx_shock_impact credit_spread_shock_impact interest_rate_shock_impact exposure_density utilisation_bucket""",
    )


def projected_balances(tables: InputTables) -> DataFrame:
    accounts = tolerant.with_instalments(tables.accounts(STRESS_FEED))
    return accounts.withColumn("balance_next_month", tolerant.balance_next_month())


def next_balance_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each account's balance one month ahead from its rate, instalment and stress scores."""
    projected = projected_balances(InputTables(spark, data_dir))
    return select_account_columns(
        projected, "account_type account_balance balance_next_month"
    )


def withdrawal_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag the accounts most likely to see withdrawals under stress."""
    scored = (
        InputTables(spark, data_dir)
        .accounts(STRESS_FEED)
        .withColumns(tolerant.withdrawal_risk())
    )
    return select_account_columns(
        scored, "account_type account_balance risk_score withdrawal_flag"
    )
