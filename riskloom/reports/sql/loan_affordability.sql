with loans as (
    select * replace (coalesce(nullif(debt_service_ratio, 0), 0.3) as debt_service_ratio)
    from {{snapshot_values}}
    where is_loan
)
select
    run_timestamp, account_id, debt_service_ratio,
    if(account_source = 'RTE' and monthly_repayment / debt_service_ratio > 6e4, 6e4, monthly_repayment / debt_service_ratio)
        as monthly_income,
    12 * monthly_income as annual_income,
    abs(account_balance) / nullif(annual_income, 0) as loan_to_income,
    if(collateral_category = 'Residential Property', 2400e0, null) as living_expenses,
    monthly_income - monthly_repayment - living_expenses as net_disposable_income,
    case
        when net_disposable_income > 0 then if(net_disposable_income > 500, 'Comfortable', 'Tight')
        else if(net_disposable_income < 0, 'Unaffordable', 'N/A')
    end as affordability_flag,
    if(arrears_days >= 60 or (net_disposable_income < 0 and lvr > 0.85), 1, 0) as default_12m
from loans
