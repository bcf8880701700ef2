select
    run_timestamp, account_id, account_principal, credit_limit, available_balance, off_bal_amount,
    advance_amount, cashback_amount, allocated_cash_collateral, interest_not_bought_to_account, interest_accrued,
    exposure_at_default, on_balance_exposure_amt, exposure_net_credit, credit_conversion_factor, credit_exposure_amount,
    capital_off_balance_amount, total_account_exposure, aggregated_monthly_balance, average_monthly_balance
from {{loan_values}}
