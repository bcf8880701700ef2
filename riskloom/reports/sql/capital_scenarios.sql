with runs as (
    select
        run_timestamp,
        unnest(['Base', 'Mild_Stress']) as scenario,
        unnest([1, 1.1]) * sum((ead_on + ead_off) * weight) as total_rwa,
        sum(coalesce(account_principal, 0) + greatest(off_bal_amount, 0)) as leverage_exposure
    from {{capital_inputs}}
    group by run_timestamp
)
select
    run_timestamp, scenario, total_rwa,
    0.08e0 as min_capital_ratio, 0.025e0 as buffers_ratio, 0.105e0 as required_ratio,
    total_rwa * required_ratio as required_capital,
    6.5e9 as cet1, 8e9 as tier1, 9e9 as total_capital,
    cet1 / nullif(total_rwa, 0) as cet1_ratio,
    tier1 / nullif(total_rwa, 0) as tier1_ratio,
    total_capital / nullif(total_rwa, 0) as total_capital_ratio,
    leverage_exposure,
    tier1 / nullif(leverage_exposure, 0) as leverage_ratio
from runs
