select
    run_timestamp, account_id, transfer_rate, transfer_spread, basis_calculation, irr_calculation,
    expected_return, liquidity_premium, funding_cost_rate
from {{account_values}}
