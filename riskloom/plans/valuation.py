"""Warehouse valuation formulas, organised as groups of columns that ``derive`` adds to the accounts.

Loans and deposits are valued together, so each feed is joined once. Missing inputs produce nulls and
are not imputed. Formula groups are row-level transformations, so they also support streaming DataFrames.
Their expressions are not bound to a DataFrame, so each group is built once per process and cached.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    datediff,
    dayofmonth,
    lit,
    month,
    when,
    year,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import (
    above,
    first_match,
    binary_flag,
    translate,
    label_by_upper_bound,
    yes_no_flag,
)
from riskloom.functions.numeric import clip_lower, clip_upper, clip, safe_divide
from riskloom.operators.peers import RankSpec, with_peer_measures
from riskloom.operators.skew import SkewedRows
from riskloom.plans import formulas
from riskloom.plans.formulas import by_product_type
from riskloom.sources.schemas import RUN

Columns = Mapping[str, Column]
FormulaGroup = Callable[[], Columns]

# Deposits have no collateral to derive an LGD from. Their provision uses the base rate instead.
DEPOSIT_LGD = 0.16
DEPOSIT_PROVISION_RATE = 0.25

# Regulatory loss given default (LGD) for asset classes with a rate below the default of 0.6.
REGULATORY_LGD = {
    "Standard Residential Mortgage": 0.2,
    "Non-standard Residential Mortgage": 0.35,
    "Standard Commercial Property": 0.45,
}


@cache
def terms() -> Columns:
    """Return account age, remaining term and liquidity bucket as of the portfolio date. Deposits are at call."""
    portfolio_date = col("date_of_portfolio")
    months = formulas.months_to_maturity()
    days_since_settlement = datediff(portfolio_date, "date_of_settlement")
    return {
        "days_since_origination": datediff(portfolio_date, "date_of_origination"),
        "days_since_settlement": days_since_settlement,
        "days_until_maturity": datediff("date_of_maturity", portfolio_date),
        "relationship_length_years": year(portfolio_date) - year("date_of_origination"),
        "day_of_month": dayofmonth(portfolio_date),
        "vintage": year(portfolio_date) * 100 + month(portfolio_date),
        "term": by_product_type(months, 0),
        "seasoning_months": days_since_settlement / 30,
        "tenor_years": months / 12,
        "liquidity_bucket": by_product_type(
            label_by_upper_bound(months, formulas.LIQUIDITY_BUCKETS, "Long"), "Short"
        ),
        "stable_funding_flag": by_product_type(yes_no_flag(months >= 12), "Y"),
    }


@cache
def repayments() -> Columns:
    """Return nominal periodic interest rates and the monthly loan repayment."""
    annual_rate = col("interest_rate") / 100
    amortization_type = col("amortization_type")
    return {
        "annual_rate": annual_rate,
        "daily_rate": annual_rate / 365,
        "monthly_rate": annual_rate / 12,
        "monthly_repayment": by_product_type(
            formulas.repayment(col("account_balance"), annual_rate / 12)
        ),
        "io_flag": yes_no_flag(amortization_type == "InterestOnly"),
        "bullet_flag": yes_no_flag(amortization_type == "Bullet"),
        "rate_bucket": label_by_upper_bound(
            col("interest_rate"), formulas.RATE_BUCKETS, ">8%"
        ),
    }


@cache
def collateral() -> Columns:
    """Return the loan-to-value ratio (LVR), mortgage insurance flag, exposure group and asset class."""
    source = col("account_source")
    category = col("collateral_category")
    lvr = formulas.loan_to_value()
    is_residential = formulas.is_residential()
    is_commercial = category.isin(*formulas.COMMERCIAL)
    is_amortising = col("amortization_type") == "P&I"
    exposure_group_rules = [
        (source == "RTE", "RETL"),
        ((source == "BBK") & (col("account_balance") > formulas.LARGE_LOAN), "CORP"),
        (is_residential, "RESI"),
        (is_commercial, "COMM"),
    ]
    asset_class_rules = [
        (
            is_residential & is_amortising & (lvr <= formulas.HIGH_LVR),
            "Standard Residential Mortgage",
        ),
        (is_residential, "Non-standard Residential Mortgage"),
        (is_commercial & is_amortising & (lvr <= 0.6), "Standard Commercial Property"),
        (is_commercial, "Non-standard Commercial Property"),
        (category.isin(*formulas.OTHER_SECURED), "Other Secured Exposure"),
    ]
    return {
        "lvr": lvr,
        "source_lvr": lvr,
        "lvr_rwa": lvr * 100,
        "lmi_flag": by_product_type(yes_no_flag(lvr > formulas.HIGH_LVR)),
        "exposure_group": by_product_type(
            first_match(exposure_group_rules, "N/A"), "N/A"
        ),
        "regulatory_asset_class": by_product_type(
            first_match(asset_class_rules, "Unsecured Exposure")
        ),
    }


@cache
def balances() -> Columns:
    """Return drawn, undrawn, advance and collateral amounts, and accrued interest. Requires the parameters feed."""
    balance = col("account_balance")
    accrual_start_date = by_product_type(
        col("date_of_settlement"), col("date_of_origination")
    )
    return {
        "account_principal": F.abs(balance),
        "credit_limit": col("market_value"),
        "available_balance": col("market_value") - balance,
        "advance_amount": balance * col("advance_pct"),
        "cashback_amount": balance * col("cashback_pct"),
        "allocated_cash_collateral": by_product_type(F.abs(balance), balance)
        * col("collateral_pct"),
        "interest_accrued": formulas.accrued_interest(
            datediff("date_of_portfolio", accrual_start_date)
        ),
        "aggregated_monthly_balance": balance * dayofmonth("date_of_portfolio"),
        "average_monthly_balance": balance,
    }


@cache
def total_exposure() -> Columns:
    """Return the total potential exposure of each account. Requires the parameters feed.

    This is a separate group because it is the only derived column shuffled for customer aggregates.
    """
    principal, available, advance = (
        balances()[name]
        for name in ("account_principal", "available_balance", "advance_amount")
    )
    return {
        "total_account_exposure": by_product_type(
            available + principal + advance, principal
        )
    }


@cache
def transfer_pricing() -> Columns:
    """Return funds transfer pricing rates and spreads. Requires the treasury feed.

    ``funding_index`` is a fraction and the other rates are percentages; they are combined without unit conversion.
    """
    interest_rate = col("interest_rate")
    base_rate = col("base_rate")
    funding_index = col("funding_index")
    transfer_rate = base_rate + col("addon_rate")
    return {
        "transfer_rate": transfer_rate,
        "transfer_spread": transfer_rate - interest_rate,
        "basis_calculation": base_rate - interest_rate,
        "irr_calculation": interest_rate,
        "expected_return": interest_rate - funding_index,
        "liquidity_premium": lit(0.0),
        "funding_cost_rate": by_product_type(formulas.funding_cost_rate()),
    }


@cache
def credit_standing() -> Columns:
    """Derive probability of default (PD) and risk grade from the credit score, and impairment stage from arrears."""
    return {
        "pd": formulas.default_probability(),
        "risk_grade": clip(ceil((1000.0 - col("credit_score")) / 35), 1, 20).cast(
            "int"
        ),
        "stage_of_ecl": formulas.impairment_stage(),
        "impaired_flag": yes_no_flag(formulas.is_impaired()),
    }


@cache
def borrower_classes() -> Columns:
    """Classify borrowers by corporate size. Requires ``total_exposure`` followed by ``with_customer_measures``."""
    business_exposure = formulas.business_share(col("total_group_exposure"))
    return {
        "total_business_group_exposure": by_product_type(business_exposure),
        "exposure_sub_class": by_product_type(
            formulas.corporate_class(business_exposure)
        ),
        "asset_class_advanced": by_product_type(
            formulas.corporate_class(col("total_customer_exposure"))
        ),
    }


@cache
def segments() -> Columns:
    """Return the LVR band, portfolio segment and industry sector used for reporting."""
    return {
        "lvr_band": by_product_type(
            label_by_upper_bound(col("lvr_rwa"), formulas.LVR_BANDS, ">100%")
        ),
        "portfolio_segment": by_product_type(
            translate(col("exposure_group"), formulas.PORTFOLIO_SEGMENTS, "Other"),
            when(col("is_business"), "Business Deposit").otherwise("Retail Deposit"),
        ),
        "industry_sector": by_product_type(
            translate(col("collateral_category"), formulas.INDUSTRY_SECTORS, "UNSEC")
        ),
    }


@cache
def exposure() -> Columns:
    """Return on- and off-balance-sheet exposure.

    A loan's principal is covered by collateral, so only its accrued interest is exposed. The coverage is
    unknown if the collateral percentage is null. A deposit has exposure only while it is overdrawn.
    """
    balance = col("account_balance")
    principal = col("account_principal")
    available = col("available_balance")
    interest = col("interest_accrued")
    secured = col("allocated_cash_collateral")
    cashback = col("cashback_amount")
    on_balance_exposure = by_product_type(
        first_match(
            [(balance <= 0, 0.0), (secured.isNotNull(), clip_lower(interest, 0.0))]
        ),
        clip_lower(interest + balance - principal * secured - secured, 0.0),
    )
    return {
        "interest_not_bought_to_account": by_product_type(balance, interest) - secured,
        "on_balance_exposure_amt": on_balance_exposure,
        "exposure_at_default": when(balance <= 0, 0.0).otherwise(on_balance_exposure),
        "exposure_net_credit": by_product_type(
            clip_lower(interest + balance, 0.0), 0.0
        ),
        "off_bal_amount": by_product_type(available, 0.0),
        "credit_conversion_factor": by_product_type(1.0, 0.0),
        "credit_exposure_amount": by_product_type(available + cashback, 0.0),
        "capital_off_balance_amount": available + cashback,
        "credit_exposure_amount_cashback": by_product_type(
            None, principal - col("advance_amount")
        ),
    }


@cache
def loss_rate() -> Columns:
    """Return loss given default (LGD) as a fraction of exposure."""
    lvr = col("lvr")
    loan_lgd = formulas.loss_given_default(
        lvr, lvr > formulas.HIGH_LVR, safe_divide("arrears_amount", "market_value")
    )
    return {"lgd": by_product_type(loan_lgd, DEPOSIT_LGD)}


@cache
def risk_weight() -> Columns:
    """Return the standardised risk weight for loans. Mortgage insurance lowers the weight for retail loans."""
    exposure_group = col("exposure_group")
    weight_rules = [
        ((exposure_group == "RETL") & (col("lmi_flag") == "N"), 0.75),
        (exposure_group == "CORP", 1.0),
    ]
    return {"risk_weight": by_product_type(first_match(weight_rules, 0.5))}


@cache
def credit_loss() -> Columns:
    provision_rate = by_product_type(col("lgd"), DEPOSIT_PROVISION_RATE)
    return {
        "expected_credit_loss": col("pd") * provision_rate * col("exposure_at_default")
    }


@cache
def stress() -> Columns:
    """Return stressed PD, LGD and credit loss from account-level stress scores. Requires the stress feed."""
    score = col("stress_score")
    volatility = col("macro_volatility_index")
    stressed_pd = clip(1.5 * col("pd") + 0.05 * score + 0.05 * volatility, 0.001, 0.999)
    downturn_lgd = col("lgd") + 0.1
    high_lvr_add_on = when(col("lvr") > formulas.HIGH_LVR, 0.05).otherwise(0.0)
    return {
        "stress_adjusted_pd": stressed_pd,
        "stress_adjusted_lgd": clip_upper(downturn_lgd + high_lvr_add_on, 0.9),
        "stress_loss_estimate": stressed_pd
        * clip_upper(downturn_lgd, 0.9)
        * col("exposure_at_default"),
        "stress_scenario_flag": when(score + volatility > 1.2, "Severe").otherwise(
            "Base"
        ),
        "withdrawal_risk": col("withdrawal_history") * volatility,
    }


@cache
def market_shocks() -> Columns:
    """Return the impact of a 10% FX shock, credit spread widening and a 200 bp interest rate rise."""
    ead = col("exposure_at_default")
    return {
        "fx_shock_impact": when(
            col("currency") != formulas.HOME_CURRENCY, 0.1 * ead
        ).otherwise(0.0),
        "credit_spread_shock_impact": when(
            col("exposure_group") == "CORP", 0.01
        ).otherwise(0.005)
        * ead,
        "interest_rate_shock_impact": col("account_principal")
        * 0.02
        * col("term")
        / 12,
    }


@cache
def regulatory_loss() -> Columns:
    """Return regulatory PD and LGD, Basel expected loss and the regulatory classifications."""
    regulatory_pd = clip(col("pd"), 0.003, 0.2)
    regulatory_lgd = by_product_type(
        translate(col("regulatory_asset_class"), REGULATORY_LGD, 0.6), DEPOSIT_LGD
    )
    return {
        "regulatory_pd": regulatory_pd,
        "regulatory_lgd": regulatory_lgd,
        "basel_expected_loss": regulatory_pd
        * regulatory_lgd
        * col("exposure_at_default"),
        "exposure_class": col("regulatory_asset_class"),
        "risk_class": label_by_upper_bound(
            col("risk_grade"), formulas.RISK_CLASSES, "High"
        ),
        "customer_risk_segment": above(col("pd"), formulas.RISK_SEGMENTS, "Low"),
    }


@cache
def capital() -> Columns:
    """Return risk-weighted assets (RWA) and capital requirements.

    Off-balance RWA subtracts the transfer rate directly from an amount, as in the published definition.
    """
    weight = col("risk_weight")
    account_type = col("account_type")
    on_balance_rwa = col("exposure_at_default") * weight
    off_balance_rwa = (
        clip_lower(col("exposure_net_credit") - col("transfer_rate"), 0.0) * weight
    )
    total_rwa = on_balance_rwa + off_balance_rwa
    buffer_rate = when(col("exposure_group") == "CORP", 0.035).otherwise(
        formulas.CONSERVATION_BUFFER
    )
    lvr_source_rules = [
        (account_type == "Retail Loan", "0 - Resi LVR"),
        (col("account_source") == "FWD", "1 - LVR Orig"),
        (account_type == "Business Loan", "2 - BB CR"),
    ]
    return {
        "on_bal_rwa": on_balance_rwa,
        "off_bal_rwa": off_balance_rwa,
        "total_rwa": total_rwa,
        "capital_charge": formulas.MIN_CAPITAL_RATIO * total_rwa,
        "capital_buffer_impact": buffer_rate * total_rwa,
        "risk_weighted_asset_lvr": col("account_principal") * weight,
        "lvr_source": by_product_type(first_match(lvr_source_rules, "Missing"), "N/A"),
    }


@cache
def reporting_classes() -> Columns:
    """Return the arrears bucket, defaulted exposure class, utilisation and funding source."""
    arrears_days = col("arrears_days")
    ead = col("exposure_at_default")
    credit_limit = col("credit_limit")
    defaulted_class_rules = [
        (formulas.is_residential(), "Defaulted Resi Property"),
        (
            (col("account_provision") != 0) & (col("allocated_cash_collateral") < 0),
            "Other Defaulted Property > 0.2",
        ),
    ]
    defaulted_class = first_match(
        defaulted_class_rules, "Other Defaulted Property < 0.2"
    )
    utilisation = safe_divide(
        ead, by_product_type(credit_limit, col("account_balance"))
    )
    return {
        "arrears_bucket": by_product_type(formulas.arrears_bucket(arrears_days), "0"),
        "dpd_lag": binary_flag(arrears_days > 0),
        "dpd_flag": yes_no_flag(arrears_days > 0),
        "defaulted_exposure_class": when(formulas.is_impaired(), defaulted_class),
        "utilisation_bucket": label_by_upper_bound(
            utilisation, formulas.UTILISATION_BUCKETS, ">100%"
        ),
        "ead_utilisation": when(credit_limit > 0, utilisation).otherwise(0.0),
        "exposure_density": when(ead > 0, safe_divide(ead, "account_principal")),
        "funding_source": formulas.funding_source(),
    }


@cache
def stage_split() -> Columns:
    """Split ECL, PD and LGD into per-stage columns, set to zero except for the account's impairment stage."""
    stage_columns = {
        f"stage{stage}_{suffix}": when(
            col("stage_of_ecl") == stage, col(measure)
        ).otherwise(0.0)
        for suffix, measure in {
            "ecl": "expected_credit_loss",
            "pd": "pd",
            "lgd": "lgd",
        }.items()
        for stage in (1, 2, 3)
    }
    return {**stage_columns, "impaired_net": stage_columns["stage3_ecl"]}


@cache
def returns() -> Columns:
    """Return risk-adjusted income and risk-adjusted return on capital (RAROC). Requires the fees feed."""
    revenue = col("interest_accrued") + col("fees_charged")
    income = (
        revenue
        - col("expected_credit_loss")
        - col("funding_cost")
        - col("operational_cost")
    )
    return {
        "risk_adjusted_income": income,
        "raroc": safe_divide(income, "capital_charge"),
    }


# A formula group depends only on raw columns and earlier layers. Each layer is one projection, which copies
# the row, so the layer count is kept low and groups with no dependents go in the last layer.
LAYERS: tuple[tuple[FormulaGroup, ...], ...] = (
    (terms, collateral, balances, total_exposure, transfer_pricing, credit_standing),
    (exposure, loss_rate, risk_weight),
    (credit_loss, capital),
    (
        repayments,
        segments,
        borrower_classes,
        stage_split,
        stress,
        market_shocks,
        regulatory_loss,
        reporting_classes,
        returns,
    ),
)

# Formula groups required for each of the main outputs.
EXPOSURE = (balances, exposure)
CREDIT_LOSS = (*EXPOSURE, collateral, credit_standing, loss_rate, credit_loss)
STRESSED = (*CREDIT_LOSS, terms, stress, market_shocks)
RISK_WEIGHT = (*EXPOSURE, collateral, risk_weight)
CAPITAL = (*RISK_WEIGHT, transfer_pricing, capital)
RETURNS = (*CREDIT_LOSS, *CAPITAL, returns)
ALL_FORMULA_GROUPS = tuple(group for layer in LAYERS for group in layer)


def derive(accounts: DataFrame, *families: FormulaGroup) -> DataFrame:
    """Add the columns of the given formula groups in dependency order, ignoring argument order and duplicates."""
    for layer in LAYERS:
        if columns := {
            name: expr
            for group in layer
            if group in families
            for name, expr in group().items()
        }:
            accounts = accounts.withColumns(columns)
    return accounts


# Aggregates per customer and product: output column -> (aggregate function, input column).
_CUSTOMER_MEASURES = {
    "total_customer_exposure": (F.sum, "account_balance"),
    "total_group_exposure": (F.sum, "total_account_exposure"),
    "average_interest_rate": (avg, "interest_rate"),
    "average_base_rate": (avg, "base_rate"),
    "average_addon_rate": (avg, "addon_rate"),
    "average_basis_cost": (avg, "basis_cost"),
}
# Rank nulls first because an unknown exposure could be the largest.
_EXPOSURE_RANK = RankSpec(
    "group_exposure_rank", "total_account_exposure", nulls_first=True
)


def with_customer_measures(accounts: SkewedRows, ranked: bool = False) -> DataFrame:
    """Add totals and averages per customer, run and product, along with the customer tier.

    Average treasury rates are added if that feed is joined. Group exposure is added if ``total_exposure`` has
    been derived, which ``ranked`` also requires. Deposits are ranked only if the customer is net overdrawn.
    """
    input_columns = set(accounts.rows.columns)
    measures = {
        name: (agg, source)
        for name, (agg, source) in _CUSTOMER_MEASURES.items()
        if source in input_columns
    }
    group_keys = ["customer_id", RUN, "is_loan", "is_business"]
    customer_exposure = col("total_customer_exposure")
    columns = {
        "customer_tier": above(customer_exposure, formulas.CUSTOMER_TIERS, "Bronze")
    }
    if ranked:
        columns[_EXPOSURE_RANK.name] = when(
            col("is_loan") | (customer_exposure > 0), col(_EXPOSURE_RANK.name)
        )
    measures_df = with_peer_measures(
        accounts, group_keys, "account_id", measures, _EXPOSURE_RANK if ranked else None
    )
    return measures_df.withColumns(columns)
