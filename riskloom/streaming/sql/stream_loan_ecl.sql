select run_timestamp, account_id, customer_id, exposure_at_default, pd, lgd, expected_credit_loss, stage_of_ecl
from {{loan_values}}
