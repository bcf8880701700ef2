"""Loan-level reports with one row per run and loan. Each reads only the feeds and derives only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.skew import SkewedRows
from riskloom.plans import formulas, tolerant, valuation
from riskloom.plans.valuation import derive
from riskloom.reports.accounts import select_account_columns
from riskloom.sources.schemas import (
    FEES_FEED,
    KEY,
    LOAN_TABLES,
    PARAMETERS_FEED,
    STRESS_FEED,
    TREASURY_FEED,
)
from riskloom.sources.tables import InputTables


def loan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute periodic rates and the monthly instalment for annuity, interest-only and bullet loans."""
    return select_account_columns(
        derive(
            InputTables(spark, data_dir).loans(), valuation.terms, valuation.repayments
        ),
        "annual_rate daily_rate monthly_rate term monthly_repayment io_flag bullet_flag rate_bucket",
    )


def loan_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan-to-value ratio (LVR), LVR band, exposure group and sector for each loan."""
    loans = InputTables(spark, data_dir).loans()
    return select_account_columns(
        derive(loans, valuation.collateral, valuation.segments),
        "lvr lvr_rwa lmi_flag lvr_band exposure_group portfolio_segment industry_sector",
    )


def loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances, accrued interest, and on- and off-balance-sheet exposure for each loan."""
    return select_account_columns(
        derive(
            InputTables(spark, data_dir).loans(PARAMETERS_FEED),
            *valuation.EXPOSURE,
            valuation.total_exposure,
        ),
        """account_principal credit_limit available_balance off_bal_amount advance_amount cashback_amount
        allocated_cash_collateral interest_not_bought_to_account interest_accrued exposure_at_default
        on_balance_exposure_amt exposure_net_credit credit_conversion_factor credit_exposure_amount
        capital_off_balance_amount total_account_exposure aggregated_monthly_balance average_monthly_balance""",
    )


def loan_ecl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's probability of default, loss given default, expected credit loss and impairment stage."""
    loans = InputTables(spark, data_dir).loans(PARAMETERS_FEED)
    return select_account_columns(
        derive(loans, *valuation.CREDIT_LOSS, valuation.stage_split),
        """exposure_at_default pd lgd expected_credit_loss stage_of_ecl stage1_ecl stage2_ecl stage3_ecl
        stage1_pd stage2_pd stage3_pd stage1_lgd stage2_lgd stage3_lgd impaired_net impaired_flag""",
    )


def loan_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stressed credit loss and the impact of FX, credit spread and interest rate shocks for each loan."""
    return select_account_columns(
        derive(
            InputTables(spark, data_dir).loans(PARAMETERS_FEED, STRESS_FEED),
            *valuation.STRESSED,
        ),
        """stress_adjusted_pd stress_adjusted_lgd stress_loss_estimate stress_scenario_flag withdrawal_risk
        fx_shock_impact credit_spread_shock_impact interest_rate_shock_impact""",
    )


def loan_regulatory_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regulatory asset class, regulatory expected loss and risk grade for each loan."""
    loans = InputTables(spark, data_dir).loans(PARAMETERS_FEED)
    return select_account_columns(
        derive(loans, *valuation.CREDIT_LOSS, valuation.regulatory_loss),
        "regulatory_pd regulatory_lgd regulatory_asset_class exposure_class basel_expected_loss risk_grade risk_class",
    )


def loan_rwa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk weight, risk-weighted assets, capital charge and buffer for each loan."""
    return select_account_columns(
        derive(
            InputTables(spark, data_dir).loans(PARAMETERS_FEED, TREASURY_FEED),
            *valuation.CAPITAL,
        ),
        """risk_weight on_bal_rwa off_bal_rwa total_rwa capital_charge capital_buffer_impact
        risk_weighted_asset_lvr lvr_source""",
    )


def loan_raroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk-adjusted return on capital (RAROC) for each loan."""
    loans = InputTables(spark, data_dir).loans(
        PARAMETERS_FEED, TREASURY_FEED, FEES_FEED
    )
    return select_account_columns(
        derive(loans, *valuation.RETURNS),
        "risk_adjusted_income capital_charge raroc",
    )


def loan_reporting_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each loan by arrears bucket, default class, utilisation and funding source."""
    loans = InputTables(spark, data_dir).loans(PARAMETERS_FEED)
    return select_account_columns(
        derive(loans, *valuation.EXPOSURE, valuation.reporting_classes),
        """arrears_bucket dpd_lag dpd_flag defaulted_exposure_class utilisation_bucket ead_utilisation
        exposure_density funding_source""",
    )


def _partition_loans_by_customer(tables: InputTables, *feeds: str) -> SkewedRows:
    return tables.by_customer(
        lambda inputs: derive(inputs.loans(*feeds), valuation.total_exposure),
        LOAN_TABLES,
    )


def loan_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's total exposure and size class, and rank the borrower's loans by exposure."""
    enriched = valuation.with_customer_measures(
        _partition_loans_by_customer(InputTables(spark, data_dir), PARAMETERS_FEED),
        ranked=True,
    )
    return select_account_columns(
        derive(enriched, valuation.borrower_classes),
        """customer_id total_account_exposure total_group_exposure total_business_group_exposure
        group_exposure_rank exposure_sub_class asset_class_advanced""",
    )


def loan_capital_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capital intensity, undrawn exposure and counterparty class for each loan."""
    enriched = valuation.with_customer_measures(
        _partition_loans_by_customer(
            InputTables(spark, data_dir), PARAMETERS_FEED, TREASURY_FEED
        )
    )
    density_columns = formulas.capital_density_columns()
    valued = derive(enriched, *valuation.CAPITAL, valuation.borrower_classes)
    return valued.withColumns(density_columns).select(*KEY, *density_columns)


def loan_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied income, affordability and the twelve-month default proxy for each loan."""
    loans = tolerant.with_instalments(
        InputTables(spark, data_dir).loans(PARAMETERS_FEED)
    )
    measures = tolerant.affordability_columns()
    return loans.withColumns(measures).select(*KEY, *measures)
