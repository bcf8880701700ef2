select
    run_timestamp, account_id, risk_weight, on_bal_rwa, off_bal_rwa, total_rwa, capital_charge,
    capital_buffer_impact, risk_weighted_asset_lvr, lvr_source
from {{loan_values}}
