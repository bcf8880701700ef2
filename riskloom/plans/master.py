"""Account valuation outputs: a staging table per product, and a master table combining all four."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.functions import col

from riskloom.plans import valuation
from riskloom.plans.formulas import by_product_type
from riskloom.plans.valuation import derive
from riskloom.sources.schemas import (
    ACCOUNT_TABLES,
    DEPOSIT_TABLES,
    FEEDS,
    FEES_FEED,
    KEY,
    LOAN_TABLES,
    PARAMETERS_FEED,
    SCHEMAS,
    STRESS_FEED,
    TREASURY_FEED,
    get_feed_column_aliases,
)
from riskloom.sources.tables import InputTables, is_from_table

BUSINESS_LOAN_PARAMETERS = "debt_service_ratio dev_cost_ratio annual_review_date rating_date insurance_expiry_date".split()

# Derived columns in the master table that apply to every account, one group per line.
_DERIVED_COLUMNS = """
    days_since_origination relationship_length_years day_of_month vintage term liquidity_bucket stable_funding_flag
    annual_rate daily_rate monthly_rate rate_bucket io_flag bullet_flag
    exposure_group portfolio_segment
    account_principal advance_amount total_account_exposure aggregated_monthly_balance average_monthly_balance
    interest_accrued allocated_cash_collateral cashback_amount interest_not_bought_to_account
    on_balance_exposure_amt exposure_at_default exposure_net_credit
    off_bal_amount credit_conversion_factor credit_exposure_amount
    pd lgd expected_credit_loss stage_of_ecl impaired_flag impaired_net
    stage1_ecl stage2_ecl stage3_ecl stage1_pd stage2_pd stage3_pd stage1_lgd stage2_lgd stage3_lgd
    transfer_rate transfer_spread basis_calculation irr_calculation expected_return liquidity_premium
    stress_adjusted_pd stress_adjusted_lgd stress_loss_estimate stress_scenario_flag withdrawal_risk
    fx_shock_impact credit_spread_shock_impact interest_rate_shock_impact
    regulatory_pd regulatory_lgd basel_expected_loss risk_grade risk_class customer_risk_segment lvr_source
    arrears_bucket dpd_lag dpd_flag utilisation_bucket ead_utilisation exposure_density funding_source
    total_customer_exposure average_interest_rate average_base_rate average_addon_rate average_basis_cost
    group_exposure_rank customer_tier cross_sell_flag
""".split()

# Derived columns that apply only to loans.
_DERIVED_LOAN_COLUMNS = """
    days_since_settlement days_until_maturity seasoning_months tenor_years monthly_repayment
    industry_sector lvr source_lvr lvr_rwa lmi_flag lvr_band
    credit_limit available_balance capital_off_balance_amount funding_cost_rate
    regulatory_asset_class exposure_class defaulted_exposure_class
    risk_weight on_bal_rwa off_bal_rwa total_rwa risk_weighted_asset_lvr capital_charge capital_buffer_impact raroc
    total_business_group_exposure exposure_sub_class asset_class_advanced
""".split()

_FEED_COLUMNS = [
    *get_feed_column_aliases(PARAMETERS_FEED),
    *get_feed_column_aliases(FEES_FEED),
    "stress_score",
    "macro_volatility_index",
    "withdrawal_history",
]
_OPTIONAL_FEEDS = {STRESS_FEED: valuation.stress, FEES_FEED: valuation.returns}


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


MASTER_COLUMNS = _deduplicate_names(
    *KEY,
    *SCHEMAS["business_loans"],
    *SCHEMAS["retail_deposits"],
    *_FEED_COLUMNS,
    *_DERIVED_COLUMNS,
    *_DERIVED_LOAN_COLUMNS,
)


def staging_columns(table_name: str) -> list[str]:
    """Return the staging columns for an account table: source, feed and product-specific derived columns."""
    columns = _deduplicate_names(
        *KEY,
        *SCHEMAS[table_name],
        *get_feed_column_aliases(TREASURY_FEED),
        *_FEED_COLUMNS,
        *_DERIVED_COLUMNS,
    )
    if table_name != "business_loans":
        columns = [name for name in columns if name not in BUSINESS_LOAN_PARAMETERS]
    if table_name in DEPOSIT_TABLES:
        return [*columns, "credit_exposure_amount_cashback"]
    return [
        *(name for name in columns if name != "monthly_deposit_frequency"),
        *_DERIVED_LOAN_COLUMNS,
        "total_group_exposure",
    ]


def value_accounts(
    tables: InputTables,
    table_names: Sequence[str] = ACCOUNT_TABLES,
    feeds: Sequence[str] = FEEDS,
    ranked: bool = True,
    add_columns: Callable[[DataFrame], DataFrame] = lambda accounts: accounts,
) -> DataFrame:
    """Run the full valuation on the given account tables.

    Rows are shuffled twice: by account to join the feeds, then by customer. All but one of the derived columns
    are added afterwards, so they are never shuffled. The stress feed, fees feed and ranking are optional;
    omitting them also omits their dependent columns. ``add_columns`` adds custom columns between the two
    shuffles, while rows are still narrow and partitioned by account.
    """
    accounts = tables.by_customer(
        lambda inputs: derive(
            add_columns(inputs.accounts(*feeds, names=table_names)),
            valuation.total_exposure,
        ),
        table_names,
    )
    measures_df = valuation.with_customer_measures(accounts, ranked)
    skipped_groups = {
        group for feed, group in _OPTIONAL_FEEDS.items() if feed not in feeds
    }
    valued_df = nullify_inapplicable_parameters(
        derive(measures_df, *(set(valuation.ALL_FORMULA_GROUPS) - skipped_groups))
    )
    # Customer measures are aggregated per product, so cross-selling is never detected here.
    return valued_df.withColumn("cross_sell_flag", lit("N"))


def nullify_inapplicable_parameters(accounts: DataFrame) -> DataFrame:
    """Set parameters that do not apply to an account's product to null."""
    business_loan_columns = {
        name: when(is_from_table("business_loans"), col(name))
        for name in BUSINESS_LOAN_PARAMETERS
    }
    deposit_columns = {
        "monthly_deposit_frequency": by_product_type(
            None, col("monthly_deposit_frequency")
        )
    }
    return accounts.withColumns(business_loan_columns | deposit_columns)


def to_master(valued_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Project valued accounts to the master table schema, classifying deposits as long-term funding."""
    master_df = valued_df.withColumn(
        "liquidity_bucket", by_product_type(col("liquidity_bucket"), "Long")
    )
    existing_columns = set(valued_df.columns)
    return master_df.selectExpr(
        [name for name in (*MASTER_COLUMNS, *extra_columns) if name in existing_columns]
    )


def _build_staging(tables: InputTables, table_names: Sequence[str]) -> DataFrame:
    columns = _deduplicate_names(
        *(column for name in table_names for column in staging_columns(name))
    )
    return value_accounts(tables, table_names).select(columns)


def loan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and loan with all input and derived columns."""
    return _build_staging(InputTables(spark, data_dir), LOAN_TABLES)


def deposit_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and deposit with all input and derived columns."""
    return _build_staging(InputTables(spark, data_dir), DEPOSIT_TABLES)


def master_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 158-column master table used by the marts and models, with one row per run and account."""
    return to_master(value_accounts(InputTables(spark, data_dir)))
