select
    run_timestamp, account_id, account_type,
    arrears_flag, arrears_pct, provision_flag, provision_pct, cashback_flag, cashback_pct, advance_pct, collateral_pct,
    funding_cost_pct, fees_amount_pct, operational_cost_pct, debt_service_ratio, dev_cost_ratio,
    annual_review_date, rating_date, insurance_expiry_date, monthly_deposit_frequency,
    fees_charged, funding_cost, operational_cost,
    interest_rate_type, base_rate, addon_rate, basis_cost, liquidity_rate, funding_index,
    stress_score, macro_volatility_index, withdrawal_history
from {{accounts_with_feeds}}
