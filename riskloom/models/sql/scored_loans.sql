select run_timestamp, account_id, pd, if(arrears_days >= 60, 1, 0) as label
from {{common_values}}
where is_loan and pd is not null
