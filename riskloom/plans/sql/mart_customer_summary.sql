select
    run_timestamp, date_of_portfolio, customer_id,
    count(*) as total_accounts,
    sum(account_balance) as total_balance,
    sum(account_principal) as total_principal,
    sum(exposure_at_default) as total_ead,
    sum(expected_credit_loss) as total_ecl,
    sum(total_rwa) as total_rwa,
    sum(capital_charge) as total_capital_charge,
    sum(interest_accrued) as total_interest_accrued,
    avg(pd) as average_pd,
    avg(lgd) as average_lgd,
    avg(interest_rate) as average_interest_rate,
    max(risk_grade) as highest_risk_grade,
    max(stage_of_ecl) as highest_stage,
    count(*) filter (impaired_flag = 'Y') as impaired_accounts,
    customer_tier, customer_risk_segment, geographic_region
from {{master_accounts}}
group by all
