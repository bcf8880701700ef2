"""The full snapshot formula set: capital, returns, stress and classifications. Requires the supplementary feeds.

Warehouse columns are reused where the two formula sets agree. This module implements the differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.functions import col

from riskloom.functions.labels import (
    above,
    first_match,
    label_by_upper_bound,
    yes_no_flag,
)
from riskloom.functions.numeric import clip_lower, clip_upper, fill_null, safe_divide
from riskloom.plans import formulas, tolerant, valuation
from riskloom.plans.formulas import by_product_type
from riskloom.plans.snapshot import read_validated_tables
from riskloom.sources.schemas import FEEDS, KEY
from riskloom.sources.tables import InputTables, union_accounts, deduplicate_accounts

# In this formula set a loan is in default only once it is more than this many days past due.
DEFAULT_THRESHOLD_DAYS = 90
CASHBACK_CONVERSION_FACTOR = 0.4

_SHARED_BASE_STEPS = (
    valuation.terms,
    valuation.repayments,
    valuation.collateral,
    valuation.balances,
    valuation.transfer_pricing,
    valuation.credit_standing,
)
_SHARED_CAPITAL_STEPS = (valuation.capital, valuation.regulatory_loss)
_SHARED_RESULT_STEPS = (
    valuation.segments,
    valuation.stress,
    valuation.market_shocks,
    valuation.stage_split,
)
# Output order of the result columns, regardless of which projection computes them.
_RESULT_COLUMNS = """
    lvr monthly_rate monthly_repayment interest_accrued lgd exposure_at_default expected_credit_loss past_due_ecl
    interest_not_bought_to_account on_balance_exposure_amt exposure_net_credit off_bal_amount credit_conversion_factor
    capital_off_balance_amount credit_exposure_amount credit_exposure_amount_cashback total_business_group_exposure
    risk_weight on_bal_rwa off_bal_rwa total_rwa capital_charge capital_buffer_impact risk_weighted_asset_lvr
    lvr_source lvr_band portfolio_segment industry_sector stage1_ecl stage2_ecl stage3_ecl stage1_pd stage2_pd
    stage3_pd stage1_lgd stage2_lgd stage3_lgd impaired_net stress_adjusted_pd stress_adjusted_lgd
    stress_loss_estimate stress_scenario_flag fx_shock_impact credit_spread_shock_impact interest_rate_shock_impact
    regulatory_pd regulatory_lgd basel_expected_loss exposure_class risk_class customer_risk_segment
""".split()
# Intermediate columns, and warehouse columns whose equivalent has a different name here.
_INTERNAL_COLUMNS = "is_loan is_business regulatory_asset_class irr_calculation liquidity_premium withdrawal_risk".split()


def _with_rating(accounts: DataFrame) -> DataFrame:
    """Override the score-based risk grade with ``rating`` where an account table provides one."""
    if "rating" not in accounts.columns:
        return accounts
    return accounts.withColumn(
        "risk_grade", coalesce(col("rating").try_cast("int"), "risk_grade")
    )


def _with_term_columns(accounts: DataFrame) -> DataFrame:
    """Add term columns. Null dates default to the portfolio date, and the vintage is the origination year."""
    filled_df = accounts.fillna(
        0,
        ["days_since_origination", "days_since_settlement", "seasoning_months", "term"],
    )
    return filled_df.drop("relationship_length_years").withColumns(
        {
            "vintage": formulas.origination_year(),
            "tenor_years": col("term") / 12,
            "liquidity_bucket": label_by_upper_bound(
                col("term"), formulas.LIQUIDITY_BUCKETS, "Long"
            ),
            "stable_funding_flag": yes_no_flag(~col("is_loan") & (col("term") >= 12)),
        }
    )


def _with_amount_columns(accounts: DataFrame) -> DataFrame:
    """Add amount columns. Null collateral and cashback percentages default to zero; only cashback is off-balance-sheet."""
    balance = col("account_balance")
    credit_limit = by_product_type(col("market_value"), 0.0)
    collateral = by_product_type(F.abs(balance) * fill_null("collateral_pct", 0.0), 0.0)
    cashback = by_product_type(fill_null(balance * col("cashback_pct"), 0.0), 0.0)
    return accounts.withColumns(
        {
            "interest_accrued": tolerant.interest_accrued(),
            "credit_limit": credit_limit,
            "available_balance": clip_lower(credit_limit - balance, 0.0),
            "allocated_cash_collateral": collateral,
            "interest_not_bought_to_account": balance - collateral,
            "off_bal_amount": lit(0.0),
            "credit_conversion_factor": by_product_type(1.0, 0.0),
            **dict.fromkeys(
                [
                    "cashback_amount",
                    "capital_off_balance_amount",
                    "credit_exposure_amount",
                ],
                cashback,
            ),
            "credit_exposure_amount_cashback": CASHBACK_CONVERSION_FACTOR * cashback,
            "source_lvr": by_product_type(
                clip_upper(fill_null(formulas.loan_to_value(), 1.0), formulas.MAX_LVR)
            ),
            "total_business_group_exposure": formulas.business_share(
                col("total_group_exposure")
            ),
        }
    )


def _with_exposure(accounts: DataFrame) -> DataFrame:
    """Add the on-balance-sheet exposure and its risk weight, treating a null provision as zero."""
    gross_exposure = col("interest_accrued") + col("allocated_cash_collateral")
    capital_inputs = tolerant.capital_inputs()
    weighted_df = valuation.derive(
        accounts.withColumns(capital_inputs), valuation.risk_weight
    )
    # Repeat the risk weight's input expressions instead of passing the columns through, to keep both in one projection.
    return weighted_df.withColumns(
        {
            **capital_inputs,
            "on_balance_exposure_amt": clip_lower(
                gross_exposure - fill_null("account_provision", 0.0), 0.0
            ),
            "lvr_rwa": col("lvr") * 100,
        }
    )


def _reorder_output_columns(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(
        *[name for name in accounts.columns if name not in _RESULT_COLUMNS],
        *_RESULT_COLUMNS,
    )


def _with_losses(accounts: DataFrame) -> DataFrame:
    """Add loss and return columns, treating null amounts as zero.

    The stressed loss uses the score-based PD and LGD, while the output PD and LGD use the flat stress scenario.
    """
    exposure = fill_null("exposure_at_default", 0.0)
    category = col("collateral_category")
    regulatory_lgd = first_match(
        [
            (formulas.is_residential(), 0.2),
            (category.isin(*formulas.COMMERCIAL), 0.45),
            (category.isin(*formulas.OTHER_SECURED) | ~col("is_loan"), col("lgd")),
        ],
        0.6,
    )
    flat_pd, flat_lgd = formulas.flat_stress_pd_lgd()
    stage_columns = [
        f"stage{stage}_{measure}" for stage in (1, 2, 3) for measure in ("ecl", "pd")
    ]
    return accounts.fillna(0.0, stage_columns).withColumns(
        {
            "raroc": safe_divide(tolerant.risk_adjusted_income(), "capital_charge"),
            "regulatory_lgd": regulatory_lgd,
            "basel_expected_loss": col("regulatory_pd") * regulatory_lgd * exposure,
            "stress_loss_estimate": col("stress_adjusted_pd")
            * col("stress_adjusted_lgd")
            * exposure,
            "stress_adjusted_pd": flat_pd,
            "stress_adjusted_lgd": flat_lgd,
            "impaired_net": col("allocated_cash_collateral"),
        }
    )


def _with_classifications(accounts: DataFrame) -> DataFrame:
    """Add buckets, flags and classes.

    Out-of-range values get a null bucket. Customers are classified by business exposure and arrears.
    """
    arrears_days = fill_null("arrears_days", 0)
    rate = col("interest_rate")
    business_exposure = col("total_business_group_exposure")
    utilisation = when(
        col("credit_limit") > 0, safe_divide("exposure_at_default", "credit_limit")
    )
    has_provision = ~col("account_provision").eqNullSafe(0)
    has_negative_collateral = col("allocated_cash_collateral") < 0
    defaulted_class_rules = [
        (formulas.is_residential(), "Defaulted Resi Property"),
        (has_provision & has_negative_collateral, "Other Defaulted Property > 0.2"),
        (~has_provision & ~has_negative_collateral, "Other Defaulted Property < 0.2"),
    ]
    segment_rules = [
        ((col("pd") > 0.25) & (arrears_days > 60), "High"),
        ((col("pd") > 0.10) & (arrears_days > 30), "Medium"),
    ]
    return accounts.withColumns(
        {
            "type_of_account": by_product_type("Loan", "Deposit"),
            "lvr_band": when(col("lvr") > 0, col("lvr_band")),
            "rate_bucket": when(
                rate > 0,
                label_by_upper_bound(rate, formulas.RATE_BUCKETS | {100: ">8%"}, None),
            ),
            "ead_utilisation": utilisation,
            "utilisation_bucket": when(
                utilisation.isNotNull(),
                label_by_upper_bound(
                    utilisation, formulas.UTILISATION_BUCKETS, ">100%"
                ),
            ),
            "funding_source": formulas.funding_source(),
            "funding_cost_rate": formulas.funding_cost_rate(),
            "arrears_bucket": formulas.arrears_bucket(clip_lower(arrears_days, 0)),
            "dpd_flag": yes_no_flag(arrears_days > 0),
            "impaired_flag": yes_no_flag(arrears_days > DEFAULT_THRESHOLD_DAYS),
            "defaulted_exposure_class": when(
                arrears_days > DEFAULT_THRESHOLD_DAYS,
                first_match(defaulted_class_rules),
            ),
            "portfolio_segment": by_product_type(col("portfolio_segment"), "Other"),
            "industry_sector": fill_null("industry_sector", "UNSEC"),
            "exposure_class": fill_null("exposure_class", "N/A"),
            "exposure_sub_class": by_product_type(
                formulas.corporate_class(business_exposure), "Not Applicable"
            ),
            "customer_tier": above(
                business_exposure, formulas.CUSTOMER_TIERS, "Bronze"
            ),
            "customer_risk_segment": first_match(segment_rules, "Low"),
        }
    )


def portfolio_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and account with its inputs and all snapshot formula columns, unrounded.

    Each projection copies the whole row, so the steps are ordered to need only four. Columns that depend only on
    the inputs come first. That makes the first projection too wide for whole-stage codegen to fuse it with the
    next into a single method, which would be too large for the JVM to compile.
    """
    accounts = InputTables(spark, data_dir).by_customer(
        lambda tables: tables.attach(
            deduplicate_accounts(union_accounts(read_validated_tables(tables))), *FEEDS
        )
    )
    valued_df = (
        tolerant.with_relationship_measures(accounts)
        .transform(valuation.derive, *_SHARED_BASE_STEPS)
        .drop("lvr", "monthly_rate", "monthly_repayment")
        .transform(_with_rating)
        .transform(_with_amount_columns)
        .transform(tolerant.with_instalments)
        .transform(_with_exposure)
        .transform(tolerant.with_credit_loss)
        .transform(valuation.derive, *_SHARED_CAPITAL_STEPS)
        .transform(_with_term_columns)
        .transform(valuation.derive, *_SHARED_RESULT_STEPS)
        .transform(_reorder_output_columns)
        .transform(_with_losses)
        .transform(_with_classifications)
    )
    forecast_columns = {
        "balance_next_month": tolerant.balance_next_month(),
        **tolerant.withdrawal_risk(),
        **tolerant.affordability_columns(),
    }
    enriched_df = valued_df.withColumns(
        formulas.capital_density_columns()
        | formulas.run_off_columns()
        | forecast_columns
    )
    return enriched_df.selectExpr(
        *KEY,
        *[
            name
            for name in enriched_df.columns
            if name not in {*KEY, *_INTERNAL_COLUMNS}
        ],
    )
