with inputs as (
    select
        *,
        coalesce(monthly_rate, 0) as rate,
        coalesce(stress_score, 0.5) as stress,
        coalesce(macro_volatility_index, 0.6) as volatility,
        account_balance - (abs(account_balance) * rate - coalesce(monthly_repayment, 0))
            * (1 + 0.1 * stress + 0.05 * volatility) as as_loan,
        account_balance + account_balance * (rate - 0.2 * stress + 0.1 * volatility) as as_deposit
    from {{snapshot_values}}
)
select
    run_timestamp, account_id, account_type, account_balance,
    if(is_loan, as_loan, if(as_deposit > 0, 0, as_deposit)) as balance_next_month
from inputs
