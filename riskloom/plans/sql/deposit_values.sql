-- The warehouse formulas for deposits. Names with a leading underscore are intermediate results.
select
    *,
    0 as term,
    'Short' as liquidity_bucket,
    'Y' as stable_funding_flag,
    'Retail' as funding_source,
    'N/A' as exposure_group,
    'N/A' as lvr_source,
    '0' as arrears_bucket,
    if(table_name = 'retail_deposits', 'Retail Deposit', 'Business Deposit') as portfolio_segment,
    account_principal as total_account_exposure,
    account_balance * collateral_pct as allocated_cash_collateral,
    account_balance * annual_rate * (days_since_origination / 365) as interest_accrued,
    interest_accrued - allocated_cash_collateral as interest_not_bought_to_account,
    interest_accrued + account_balance - account_principal * allocated_cash_collateral - allocated_cash_collateral as _net,
    if(_net < 0, 0, _net) as on_balance_exposure_amt,
    if(account_balance <= 0, 0, on_balance_exposure_amt) as exposure_at_default,
    account_principal - advance_amount as credit_exposure_amount_cashback,
    0.16::double as lgd,
    lgd as regulatory_lgd,
    0.26::double as stress_adjusted_lgd,
    pd * 0.25 * exposure_at_default as expected_credit_loss,
    stress_adjusted_pd * 0.26 * exposure_at_default as stress_loss_estimate,
    regulatory_pd * 0.16 * exposure_at_default as basel_expected_loss,
    if(currency <> 'AUD', 0.1 * exposure_at_default, 0) as fx_shock_impact,
    0.005 * exposure_at_default as credit_spread_shock_impact,
    0 * account_principal as interest_rate_shock_impact,
    exposure_at_default / nullif(account_balance, 0) as _used,
    if(_used <= 1, ['<=25%', '25-50%', '50-75%', '75-100%'][greatest(ceil(_used * 4), 1)::int], '>100%') as utilisation_bucket,
    if(exposure_at_default > 0, exposure_at_default / account_principal, null) as exposure_density,
    rank() over (partition by run_timestamp, table_name, customer_id order by account_principal desc nulls first) as _rank,
    if(total_customer_exposure > 0, _rank::int, null) as group_exposure_rank,
    0e0 as exposure_net_credit, 0e0 as off_bal_amount, 0e0 as credit_conversion_factor, 0e0 as credit_exposure_amount,
    0e0 as stage1_ecl, 0e0 as stage1_pd, 0e0 as stage1_lgd,
    0e0 as stage2_ecl, 0e0 as stage2_pd, 0e0 as stage2_lgd,
    0e0 as stage3_ecl, 0e0 as stage3_pd, 0e0 as stage3_lgd,
    0e0 as impaired_net, 0e0 as ead_utilisation
from {{common_values}}
where not is_loan
