select
    run_timestamp, account_id, exposure_at_default, pd, lgd, expected_credit_loss, stage_of_ecl,
    columns('^stage[1-3]_ecl'), columns('^stage[1-3]_pd'), columns('^stage[1-3]_lgd'), impaired_net, impaired_flag
from {{loan_values}}
