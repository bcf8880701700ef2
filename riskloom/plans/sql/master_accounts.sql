select * exclude (
    offset_flag, linked_deposit_account, linked_deposit_balance, total_group_exposure, credit_exposure_amount_cashback,
    interest_rate_type, base_rate, addon_rate, basis_cost, liquidity_rate, funding_index
)
from (
    select * from {{loan_staging}}
    union all by name
    select * replace ('Long' as liquidity_bucket) from {{deposit_staging}}
)
