select
    run_timestamp, account_id, pd, lgd, expected_credit_loss,
    stress_adjusted_pd, stress_adjusted_lgd, stress_loss_estimate, stress_scenario_flag, withdrawal_risk,
    regulatory_pd, regulatory_lgd, basel_expected_loss, risk_grade, risk_class,
    fx_shock_impact, credit_spread_shock_impact, interest_rate_shock_impact, exposure_density, utilisation_bucket
from {{deposit_values}}
