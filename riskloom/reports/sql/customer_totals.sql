select
    run_timestamp, account_id, customer_id, total_customer_exposure,
    average_interest_rate, average_base_rate, average_addon_rate, average_basis_cost, customer_tier
from {{common_values}}
