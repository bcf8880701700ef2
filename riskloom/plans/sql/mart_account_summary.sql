select
    run_timestamp, date_of_portfolio, account_id, number_id, account_type, account_source, customer_id,
    account_balance, account_principal, available_balance, credit_limit, interest_accrued,
    interest_rate, annual_rate, transfer_rate, transfer_spread,
    pd, lgd, expected_credit_loss, stage_of_ecl, impaired_flag, exposure_at_default, risk_weight, total_rwa, capital_charge,
    exposure_group, portfolio_segment, customer_tier, risk_grade, risk_class,
    rate_bucket, liquidity_bucket, arrears_bucket, funding_source, stable_funding_flag, vintage, geographic_region, currency
from {{master_accounts}}
