select
    run_timestamp, account_id,
    if(exposure_at_default > 0, capital_charge / exposure_at_default, null) as capital_density,
    if(account_principal > 0, total_rwa / account_principal, null) as rwa_density,
    if(available_balance < 0, 0, available_balance) as undrawn_exposure,
    if(risk_weight <= 0.5, 'Low', if(risk_weight <= 0.75, 'Medium', 'High')) as risk_weight_category,
    case
        when exposure_group = 'RETL' then if(industry_sector = 'RESI', 'Retail Mortgage', 'SME Retail')
        when exposure_group <> 'CORP' or total_business_group_exposure is null then 'Other'
        else if(total_business_group_exposure > 1.5e6, 'Corporate', 'SME Corporate')
    end as counterparty_class
from {{loan_values}}
