select
    run_timestamp, account_id, annual_rate, daily_rate, monthly_rate, term, monthly_repayment,
    io_flag, bullet_flag, rate_bucket
from {{loan_values}}
