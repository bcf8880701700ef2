-- The warehouse formulas that are the same for loans and deposits.
select
    *,
    (date_of_portfolio - date_of_origination)::int as days_since_origination,
    (year(date_of_portfolio) - year(date_of_origination))::int as relationship_length_years,
    day(date_of_portfolio)::int as day_of_month,
    strftime(date_of_portfolio, '%Y%m')::int as vintage,
    interest_rate / 100 as annual_rate,
    annual_rate / 365 as daily_rate,
    annual_rate / 12 as monthly_rate,
    if(interest_rate <= 8, ['<=2%', '2-4%', '4-6%', '6-8%'][greatest(ceil(interest_rate / 2), 1)::int], '>8%') as rate_bucket,
    if(amortization_type = 'InterestOnly', 'Y', 'N') as io_flag,
    if(amortization_type = 'Bullet', 'Y', 'N') as bullet_flag,
    abs(account_balance) as account_principal,
    account_balance * advance_pct as advance_amount,
    account_balance * cashback_pct as cashback_amount,
    account_balance * day_of_month as aggregated_monthly_balance,
    account_balance as average_monthly_balance,
    1 - case when credit_score < 10 then 10 when credit_score > 990 then 990 else credit_score end / 1000 as pd,
    base_rate + addon_rate as transfer_rate,
    transfer_rate - interest_rate as transfer_spread,
    base_rate - interest_rate as basis_calculation,
    interest_rate as irr_calculation,
    interest_rate - funding_index as expected_return,
    0::double as liquidity_premium,
    1.5 * pd + 0.05 * stress_score + 0.05 * macro_volatility_index as _stressed,
    case when _stressed < 0.001 then 0.001 when _stressed > 0.999 then 0.999 else _stressed end as stress_adjusted_pd,
    if(stress_score + macro_volatility_index > 1.2, 'Severe', 'Base') as stress_scenario_flag,
    withdrawal_history * macro_volatility_index as withdrawal_risk,
    if(pd > 0.2, 0.2, pd) as regulatory_pd,
    case when credit_score >= 965 then 1 when credit_score < 335 then 20 else (1034 - credit_score) // 35 end as risk_grade,
    if(risk_grade <= 6, 'Low', if(risk_grade <= 12, 'Medium', 'High')) as risk_class,
    if(credit_score < 750, 'High', if(credit_score < 900, 'Medium', 'Low')) as customer_risk_segment,
    if(arrears_days > 0, 1, 0) as dpd_lag,
    if(arrears_days > 0, 'Y', 'N') as dpd_flag,
    if(arrears_days > 0, least(arrears_days // 30 + 1, 3), 0) as stage_of_ecl,
    if(stage_of_ecl = 3, 'Y', 'N') as impaired_flag,
    sum(account_balance) over peers as total_customer_exposure,
    avg(interest_rate) over peers as average_interest_rate,
    avg(base_rate) over peers as average_base_rate,
    avg(addon_rate) over peers as average_addon_rate,
    avg(basis_cost) over peers as average_basis_cost,
    case
        when total_customer_exposure > 5e6 then 'Platinum'
        when total_customer_exposure > 1.5e6 then 'Gold'
        when total_customer_exposure > 5e5 then 'Silver'
        else 'Bronze'
    end as customer_tier,
    'N' as cross_sell_flag
from {{accounts_with_feeds}}
window peers as (partition by run_timestamp, table_name, customer_id)
