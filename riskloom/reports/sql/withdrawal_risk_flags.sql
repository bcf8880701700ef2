select
    run_timestamp, account_id, account_type, account_balance,
    0.4 * stress_score + 0.3 * macro_volatility_index + 0.2 * (withdrawal_history / 10)
        - 0.1 * (stress_deposit_frequency / 10) as risk_score,
    if(risk_score > 0.5, 1, 0) as withdrawal_flag
from {{accounts_with_feeds}}
