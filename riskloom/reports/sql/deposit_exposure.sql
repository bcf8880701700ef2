select
    run_timestamp, account_id, annual_rate, daily_rate, monthly_rate, account_principal, total_account_exposure,
    advance_amount, cashback_amount, allocated_cash_collateral, interest_accrued, interest_not_bought_to_account,
    on_balance_exposure_amt, exposure_at_default, credit_exposure_amount_cashback,
    aggregated_monthly_balance, average_monthly_balance
from {{deposit_values}}
