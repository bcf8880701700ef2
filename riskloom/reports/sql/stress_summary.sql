select
    run_timestamp, portfolio_segment, stress_scenario_flag,
    count(*) as loans,
    sum(expected_credit_loss) as base_loss,
    sum(stress_loss_estimate) as scored_stress_loss,
    sum(least(1.35 * pd, 0.999) * least(lgd + 0.08, 0.9) * exposure_at_default) filter (pd + lgd is not null)
        as flat_stress_loss,
    sum(fx_shock_impact) as fx_shock,
    sum(credit_spread_shock_impact) as credit_spread_shock,
    sum(interest_rate_shock_impact) as interest_rate_shock
from {{loan_values}}
group by all
