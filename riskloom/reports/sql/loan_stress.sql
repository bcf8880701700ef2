select
    run_timestamp, account_id, stress_adjusted_pd, stress_adjusted_lgd, stress_loss_estimate, stress_scenario_flag,
    withdrawal_risk, fx_shock_impact, credit_spread_shock_impact, interest_rate_shock_impact
from {{loan_values}}
