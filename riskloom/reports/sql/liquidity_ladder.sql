select
    run_timestamp,
    if(contains(account_type, 'Retail'), 'Residential Mortgage', 'Corporate') as asset_class,
    funding_source, liquidity_bucket,
    count(*) as loans,
    sum(account_principal) as principal,
    sum(account_principal / if(term >= 1, term, 1)) as monthly_run_off,
    avg(liquidity_rate * term / 360) as average_liquidity_premium,
    avg(0.01e0 * term) as average_liquidity_charge,
    avg(interest_rate / nullif(if(term = 0, 2, 1 + term), 0)) as average_irr
from {{loan_values}}
group by all
