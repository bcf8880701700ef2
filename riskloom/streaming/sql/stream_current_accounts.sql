select
    account_id, run_timestamp,
    min(run_timestamp) over (partition by account_id) as first_run,
    date_of_portfolio, account_type, customer_id, account_balance, interest_rate, credit_score, geographic_region, full_name
from {{distinct_accounts}}
qualify run_timestamp = max(run_timestamp) over (partition by account_id)
