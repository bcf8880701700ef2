"""Business rule lookup tables and formulas shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, greatest, lit, signum, when, year
from pyspark.sql.functions import col

from riskloom.functions.labels import Label, above, first_match, label_by_upper_bound
from riskloom.functions.numeric import (
    clip_lower,
    clip_upper,
    clip,
    finite_or_null,
    safe_divide,
)

# Collateral categories, grouped by regulatory treatment.
RESIDENTIAL = "Residential Property"
COMMERCIAL = ("Commercial", "Agri", "Dev Finance")
OTHER_SECURED = ("PI", "Other")

HOME_CURRENCY = "AUD"
# A business loan above this amount is a corporate exposure with wholesale funding.
LARGE_LOAN = 1_000_000
# Above this loan-to-value ratio a loan carries mortgage insurance; business loans should stay below it.
HIGH_LVR = 0.8
MAX_LVR = 1.5
IMPAIRED_DAYS = 60
MIN_CAPITAL_RATIO = 0.08
CONSERVATION_BUFFER = 0.025

# Labels keyed by code.
PORTFOLIO_SEGMENTS = {
    "RETL": "Retail Mortgage",
    "CORP": "Corporate",
    "RESI": "Residential Mortgage",
    "COMM": "Commercial Property",
}
INDUSTRY_SECTORS = {
    RESIDENTIAL: "RESI",
    "Commercial": "COMM",
    "Agri": "AGRI",
    "Dev Finance": "DEVF",
    "PI": "PI",
    "Other": "OTHER",
}

# Labels keyed by inclusive upper bound.
LVR_BANDS = {upper: f"{upper - 5} to <= {upper}%" for upper in range(5, 101, 5)}
RATE_BUCKETS = {2: "<=2%", 4: "2-4%", 6: "4-6%", 8: "6-8%"}
UTILISATION_BUCKETS = {0.25: "<=25%", 0.5: "25-50%", 0.75: "50-75%", 1.0: "75-100%"}
LIQUIDITY_BUCKETS = {12: "Short", 36: "Medium"}
ARREARS_BUCKETS = {29: "1-29", 59: "30-59", 89: "60-89"}
RISK_CLASSES = {6: "Low", 12: "Medium"}
RISK_WEIGHT_CATEGORIES = {0.5: "Low", 0.75: "Medium"}

# Labels keyed by exclusive lower bound.
CUSTOMER_TIERS = {500_000: "Silver", 1_500_000: "Gold", 5_000_000: "Platinum"}
CORPORATE_CLASSES = {
    1_500_000: "General Corporate - SME Corporate",
    5_000_000: "General Corporate - Other",
}
RISK_SEGMENTS = {0.10: "Medium", 0.25: "High"}


def by_product_type(loan_value: Label, deposit_value: Label = None) -> Column:
    """Return ``loan_value`` for loans and ``deposit_value`` (null by default) for deposits."""
    return when(col("is_loan"), loan_value).otherwise(deposit_value)


def loan_to_value() -> Column:
    return safe_divide("account_balance", "market_value")


def is_residential() -> Column:
    return col("collateral_category") == RESIDENTIAL


def is_impaired() -> Column:
    return col("arrears_days") >= IMPAIRED_DAYS


def impairment_stage() -> Column:
    arrears_days = col("arrears_days")
    return first_match(
        [(is_impaired(), 3), (arrears_days >= 30, 2), (arrears_days >= 1, 1)], 0
    )


def default_probability() -> Column:
    return 1 - clip(col("credit_score") / 1000, 0.01, 0.99)


def loss_given_default(
    lvr: Column, is_insured: Column, arrears_ratio: Column
) -> Column:
    """Compute LGD from a 25% base that increases with LVR and arrears and decreases with mortgage insurance."""
    lvr_adjustment = clip(0.15 * (lvr - 0.6), -0.1, 0.3)
    insurance_discount = when(is_insured, 0.05).otherwise(0.0)
    return clip(
        0.25
        + lvr_adjustment
        - insurance_discount
        + 0.2 * clip_upper(arrears_ratio, 1.0),
        0.1,
        0.9,
    )


def months_to_maturity() -> Column:
    """Return whole 30-day months to maturity, rounding half away from zero. Negative once past maturity."""
    days = datediff("date_of_maturity", "date_of_portfolio")
    return ((days + 15 * signum(days)) / 30).cast("int")


def repayment(balance: Column, monthly_rate: Column) -> Column:
    """Compute the monthly instalment: an annuity for P&I loans, interest for interest-only loans, otherwise zero."""
    interest = balance * monthly_rate
    compound_factor = F.pow(1 + monthly_rate, months_to_maturity())
    amortization = col("amortization_type")
    annuity = finite_or_null(
        safe_divide(interest * compound_factor, compound_factor - 1)
    )
    return first_match(
        [
            (amortization == "P&I", annuity),
            (amortization == "InterestOnly", finite_or_null(interest)),
        ],
        0.0,
    )


def accrued_interest(days: Column) -> Column:
    return col("account_balance") * (col("interest_rate") / 100) * (days / 365)


def committed_exposure() -> Column:
    """Sum the drawn, undrawn and advanced amounts, keeping each non-negative so that none offsets another."""
    balance = col("account_balance")
    undrawn = col("market_value") - balance
    advanced = balance * col("advance_pct")
    return by_product_type(
        clip_lower(undrawn, 0.0) + F.abs(balance) + clip_lower(advanced, 0.0),
        F.abs(balance),
    )


def business_share(exposure: Column) -> Column:
    """Return ``exposure`` for business banking accounts and 0 for all others."""
    return when(col("account_source") == "BBK", exposure).otherwise(0.0)


def corporate_class(exposure: Column) -> Column:
    return above(exposure, CORPORATE_CLASSES, "General Corporate - SME Retail")


def arrears_bucket(arrears_days: Column) -> Column:
    return when(arrears_days == 0, "0").otherwise(
        label_by_upper_bound(arrears_days, ARREARS_BUCKETS, "90+")
    )


def funding_source() -> Column:
    is_large = (col("account_source") == "BBK") & (
        F.abs("account_balance") > LARGE_LOAN
    )
    return when(col("is_loan") & is_large, "Wholesale").otherwise("Retail")


def origination_year() -> Column:
    return year(coalesce("date_of_origination", "date_of_portfolio"))


def capital_density_columns() -> dict[str, Column]:
    """Return capital density and counterparty class columns. Requires the capital and borrower exposure columns."""
    exposure = col("exposure_at_default")
    principal = col("account_principal")
    is_retail = col("exposure_group") == "RETL"
    is_corporate = col("exposure_group") == "CORP"
    is_large = col("total_business_group_exposure") > 1_500_000
    counterparty_rules = [
        (~col("is_loan"), "Deposit"),
        (is_retail & is_residential(), "Retail Mortgage"),
        (is_retail, "SME Retail"),
        (is_corporate & is_large, "Corporate"),
        (is_corporate & ~is_large, "SME Corporate"),
    ]
    return {
        "capital_density": when(exposure > 0, safe_divide("capital_charge", exposure)),
        "rwa_density": when(principal > 0, safe_divide("total_rwa", principal)),
        "undrawn_exposure": clip_lower(col("available_balance"), 0.0),
        "risk_weight_category": by_product_type(
            label_by_upper_bound(col("risk_weight"), RISK_WEIGHT_CATEGORIES, "High"),
            "Medium",
        ),
        "counterparty_class": first_match(counterparty_rules, "Other"),
    }


def flat_stress_pd_lgd() -> tuple[Column, Column]:
    """Return the stressed PD and LGD under a downturn scenario applied uniformly to all accounts."""
    return clip_upper(1.35 * col("pd"), 0.999), clip_upper(col("lgd") + 0.08, 0.9)


def run_off_columns() -> dict[str, Column]:
    """Return straight-line repayment and liquidity cost columns for an account's remaining ``term``."""
    term = col("term")
    asset_class = when(
        col("account_type").contains("Retail"), "Residential Mortgage"
    ).otherwise("Corporate")
    return {
        "asset_class": by_product_type(asset_class, "Other"),
        "straight_line_repayment": by_product_type(
            F.abs("account_balance") / greatest(term, lit(1)), 0.0
        ),
        "term_liquidity_premium": col("liquidity_rate") * term / 360,
        "liquidity_charge": 0.01 * term,
        "term_irr": safe_divide(
            "interest_rate", 1 + when(term == 0, 1).otherwise(term)
        ),
    }


def funding_cost_rate() -> Column:
    """Compute the bank's cost of funds for an account. Requires the treasury feed."""
    return col("funding_index") + col("basis_cost") + col("liquidity_rate")
