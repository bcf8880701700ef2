"""The snapshot formula set: a null-tolerant valuation that applies defaults where the warehouse leaves nulls.

It compounds rates, treats null LVR, arrears and exposure as zero, and aggregates customer measures across
all products. Existing input columns are never overwritten, so a source can supply precomputed values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, greatest, lit, nullifzero, when
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match, binary_flag, yes_no_flag
from riskloom.functions.numeric import (
    clip_lower,
    clip_upper,
    clip,
    finite_or_null,
    fill_null,
    safe_divide,
)
from riskloom.operators.peers import RankSpec, with_peer_measures
from riskloom.operators.skew import SkewedRows
from riskloom.plans import formulas
from riskloom.plans.formulas import by_product_type
from riskloom.sources.schemas import RUN
from riskloom.sources.tables import is_from_table

# Mortgage insurance applies when the LVR, as a percentage rounded to two decimals, exceeds 80.
INSURED_LVR = 0.80005
DEFAULT_DEBT_SERVICE_RATIO = 0.3
MAX_RETAIL_MONTHLY_INCOME = 60_000.0
HOUSEHOLD_EXPENSES = 2_400.0
DEFAULT_STRESS_SCORE = 0.5
DEFAULT_VOLATILITY = 0.6


def add_missing_columns(df: DataFrame, *column_maps: Mapping[str, Column]) -> DataFrame:
    """Add columns that are not already in ``df``. Each mapping can reference columns from earlier mappings."""
    for column_map in column_maps:
        existing_columns = set(df.columns)
        df = df.withColumns(
            {
                name: expr
                for name, expr in column_map.items()
                if name not in existing_columns
            }
        )
    return df


def with_instalments(accounts: DataFrame, cap_business_lvr: bool = True) -> DataFrame:
    """Add the loan-to-value ratio, the effective monthly rate and the instalment at that rate."""
    lvr = formulas.loan_to_value()
    if cap_business_lvr:
        lvr = when(
            is_from_table("business_loans"), clip_upper(lvr, formulas.HIGH_LVR)
        ).otherwise(lvr)
    instalment = formulas.repayment(F.abs("account_balance"), col("monthly_rate"))
    return add_missing_columns(
        accounts,
        {
            "lvr": lvr,
            "monthly_rate": finite_or_null(
                F.pow(1 + col("interest_rate") / 100, 1 / 12) - 1
            ),
        },
        {"monthly_repayment": instalment},
    )


def interest_accrued() -> Column:
    """Compute interest accrued since settlement. A null settlement date defaults to the portfolio date."""
    return formulas.accrued_interest(
        fill_null(datediff("date_of_portfolio", "date_of_settlement"), 0)
    )


def with_credit_loss(accounts: DataFrame, past_due_only: bool = False) -> DataFrame:
    """Add exposure and expected credit loss, optionally limiting the loss to accounts in arrears.

    Requires ``with_instalments``.
    """
    lvr = col("lvr")
    lgd = formulas.loss_given_default(
        clip(fill_null(lvr, 0.0), 0.0, formulas.MAX_LVR),
        lvr > INSURED_LVR,
        greatest(safe_divide("arrears_amount", "market_value"), lit(0.0)),
    )
    exposure = when(col("account_balance") <= 0, 0.0).otherwise(
        clip_lower(col("interest_accrued"), 0.0)
    )
    ecl = col("pd") * col("lgd") * fill_null("exposure_at_default", 0.0)
    past_due_ecl = when(col("arrears_days") > 0, ecl).otherwise(0.0)
    return add_missing_columns(
        accounts,
        {
            "interest_accrued": interest_accrued(),
            "pd": formulas.default_probability(),
            "lgd": lgd,
            "stage_of_ecl": formulas.impairment_stage(),
        },
        {"exposure_at_default": exposure},
        {
            "expected_credit_loss": past_due_ecl if past_due_only else ecl,
            "past_due_ecl": past_due_ecl,
        },
    )


def capital_inputs() -> dict[str, Column]:
    """Return the inputs to the capital formulas that ``with_credit_loss`` does not provide."""
    return {
        "account_principal": F.abs("account_balance"),
        "exposure_net_credit": by_product_type(
            clip_lower(col("interest_accrued") + col("account_balance"), 0.0), 0.0
        ),
        "lmi_flag": yes_no_flag(col("lvr") > INSURED_LVR),
    }


def risk_adjusted_income() -> Column:
    """Compute revenue less ECL and costs, treating nulls as zero. Requires the fees feed and ``with_credit_loss``."""
    revenue = sum(fill_null(name, 0.0) for name in ("interest_accrued", "fees_charged"))
    return revenue - sum(
        fill_null(name, 0.0)
        for name in ("expected_credit_loss", "funding_cost", "operational_cost")
    )


def affordability_columns() -> dict[str, Column]:
    """Return columns for the income implied by a loan's instalment, disposable income and a 12-month default proxy.

    Requires the parameters feed and ``with_instalments``. Deposits get nulls, 'N/A' and no default.
    """
    instalment = col("monthly_repayment")
    service_ratio = by_product_type(
        fill_null(nullifzero("debt_service_ratio"), DEFAULT_DEBT_SERVICE_RATIO)
    )
    implied_income = instalment / service_ratio
    income = when(
        col("account_source") == "RTE",
        clip_upper(implied_income, MAX_RETAIL_MONTHLY_INCOME),
    ).otherwise(implied_income)
    expenses = when(formulas.is_residential(), HOUSEHOLD_EXPENSES)
    disposable_income = income - instalment - expenses
    rules = [
        (disposable_income > 500, "Comfortable"),
        (disposable_income > 0, "Tight"),
        (disposable_income < 0, "Unaffordable"),
    ]
    return {
        "debt_service_ratio": service_ratio,
        "monthly_income": income,
        "annual_income": 12 * income,
        "loan_to_income": safe_divide(F.abs("account_balance"), 12 * income),
        "living_expenses": expenses,
        "net_disposable_income": disposable_income,
        "affordability_flag": first_match(rules, "N/A"),
        "default_12m": binary_flag(
            formulas.is_impaired() | ((disposable_income < 0) & (col("lvr") > 0.85))
        ),
    }


def balance_next_month() -> Column:
    """Forecast next month's balance from the account's stress scores. Requires the stress feed and ``with_instalments``."""
    balance = col("account_balance")
    rate = fill_null("monthly_rate", 0.0)
    stress = fill_null("stress_score", DEFAULT_STRESS_SCORE)
    volatility = fill_null("macro_volatility_index", DEFAULT_VOLATILITY)
    unpaid_interest = F.abs(balance) * rate - fill_null("monthly_repayment", 0.0)
    return by_product_type(
        balance - unpaid_interest * (1 + 0.1 * stress + 0.05 * volatility),
        clip_upper(balance + balance * (rate - 0.2 * stress + 0.1 * volatility), 0.0),
    )


def withdrawal_risk() -> dict[str, Column]:
    """Return the stressed withdrawal risk score and a high-risk flag. Requires the stress feed."""
    score = (
        0.4 * col("stress_score")
        + 0.3 * col("macro_volatility_index")
        + 0.2 * (col("withdrawal_history") / 10)
        - 0.1 * (col("stress_deposit_frequency") / 10)
    )
    return {"risk_score": score, "withdrawal_flag": binary_flag(score > 0.5)}


def with_relationship_measures(accounts: SkewedRows, ranked: bool = True) -> DataFrame:
    """Add measures aggregated by customer and run across all products. Requires the parameters feed."""
    measures = {
        "customer_accounts": (count, "account_id"),
        "total_group_exposure": (F.sum, "total_account_exposure"),
        "average_interest_rate": (avg, "interest_rate"),
        "customer_since": (F.min, "date_of_origination"),
    }
    rank_spec = RankSpec("exposure_dense_rank", "total_account_exposure", dense=True)
    with_exposure = accounts.transform(
        lambda df: add_missing_columns(
            df, {rank_spec.value: formulas.committed_exposure()}
        )
    )
    partition_keys = ["customer_id", RUN]
    measures_df = with_peer_measures(
        with_exposure,
        partition_keys,
        "account_id",
        measures,
        rank_spec if ranked else None,
    )
    if ranked:
        measures_df = measures_df.withColumn(
            rank_spec.name, when(col(rank_spec.value).isNotNull(), col(rank_spec.name))
        )
    tenure_years = F.round(datediff("date_of_portfolio", "customer_since") / 365, 2)
    return add_missing_columns(
        measures_df,
        {
            "cross_sell_flag": yes_no_flag(col("customer_accounts") > 1),
            "relationship_years": fill_null(tenure_years, 0.0),
        },
    )
