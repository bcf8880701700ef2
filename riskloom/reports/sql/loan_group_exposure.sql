select
    run_timestamp, account_id, customer_id, total_account_exposure, total_group_exposure,
    total_business_group_exposure, group_exposure_rank, exposure_sub_class, asset_class_advanced
from {{loan_values}}
