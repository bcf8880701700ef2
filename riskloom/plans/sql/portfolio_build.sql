select
    run_timestamp, account_id, account_type, lvr, monthly_rate, monthly_repayment, interest_accrued,
    exposure_at_default, pd, lgd, stage_of_ecl, expected_credit_loss, past_due_ecl, is_valid
from {{snapshot_values}}
