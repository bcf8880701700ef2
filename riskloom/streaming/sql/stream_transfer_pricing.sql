select run_timestamp, account_id, interest_rate_type, transfer_rate, transfer_spread, funding_cost_rate
from {{loan_values}}
semi join ftp_inputs using (run_timestamp, account_id)
