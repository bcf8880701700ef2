-- The warehouse formulas for loans. Names with a leading underscore are intermediate results.
with amounts as (
    select
        *,
        (date_of_portfolio - date_of_settlement)::int as days_since_settlement,
        (date_of_maturity - date_of_portfolio)::int as days_until_maturity,
        round(days_until_maturity / 30)::int as term,
        pow(1 + monthly_rate, term) as _growth,
        account_balance * monthly_rate * _growth / nullif(_growth - 1, 0) as _annuity,
        account_balance / nullif(market_value, 0) as lvr,
        arrears_amount / nullif(market_value, 0) as _arrears_share,
        0.15 * (lvr - 0.6) as _gearing,
        0.25 + if(_gearing < -0.1, -0.1, if(_gearing > 0.3, 0.3, _gearing)) - if(lvr > 0.8, 0.05, 0)
            + 0.2 * if(_arrears_share > 1, 1, _arrears_share) as _lgd,
        coalesce(
            map {
                'Residential Property': 'RESI', 'Commercial': 'COMM', 'Agri': 'AGRI',
                'Dev Finance': 'DEVF', 'PI': 'PI', 'Other': 'OTHER'
            }[collateral_category],
            'UNSEC'
        ) as industry_sector,
        industry_sector in ('COMM', 'AGRI', 'DEVF') as _is_commercial,
        case
            when account_source = 'RTE' then 'RETL'
            when account_source = 'BBK' and account_balance > 1e6 then 'CORP'
            else if(industry_sector = 'RESI', 'RESI', if(_is_commercial, 'COMM', 'N/A'))
        end as exposure_group,
        market_value - account_balance as available_balance,
        account_principal * collateral_pct as allocated_cash_collateral,
        account_balance * annual_rate * (days_since_settlement / 365) as interest_accrued,
        case
            when account_balance <= 0 then 0
            when collateral_pct is not null then if(interest_accrued < 0, 0, interest_accrued)
        end as exposure_at_default,
        if(interest_accrued + account_balance < 0, 0, interest_accrued + account_balance) as exposure_net_credit,
        available_balance + account_principal + advance_amount as total_account_exposure
    from {{common_values}}
    where is_loan
),
risks as (
    select
        *,
        if(_lgd < 0.1, 0.1, if(_lgd > 0.9, 0.9, _lgd)) as lgd,
        pd * lgd * exposure_at_default as expected_credit_loss,
        amortization_type = 'P&I' and lvr <= if(_is_commercial, 0.6, 0.8) as _is_standard,
        if(exposure_group = 'CORP', 1, if(exposure_group = 'RETL' and (lvr > 0.8) is not true, 0.75, 0.5))::double as risk_weight,
        exposure_at_default * risk_weight as on_bal_rwa,
        if(exposure_net_credit < transfer_rate, 0, exposure_net_credit - transfer_rate) * risk_weight as off_bal_rwa,
        on_bal_rwa + off_bal_rwa as total_rwa,
        sum(total_account_exposure) over peers as total_group_exposure,
        (rank() over (peers order by total_account_exposure desc nulls first))::int as group_exposure_rank
    from amounts
    window peers as (partition by run_timestamp, table_name, customer_id)
)
select
    *,
    days_since_settlement / 30 as seasoning_months,
    term / 12 as tenor_years,
    if(term <= 12, 'Short', if(term <= 36, 'Medium', 'Long')) as liquidity_bucket,
    if(term >= 12, 'Y', 'N') as stable_funding_flag,
    case amortization_type
        when 'P&I' then if(isfinite(_annuity), _annuity, null)
        when 'InterestOnly' then account_balance * monthly_rate
        else 0
    end as monthly_repayment,
    lvr as source_lvr,
    lvr * 100 as lvr_rwa,
    if(lvr > 0.8, 'Y', 'N') as lmi_flag,
    list_min(list_filter(range(5, 101, 5), lambda top: lvr * 100 <= top)) as _band,
    coalesce((_band - 5) || ' to <= ' || _band || '%', '>100%') as lvr_band,
    map {
        'RETL': 'Retail Mortgage', 'CORP': 'Corporate', 'RESI': 'Residential Mortgage',
        'COMM': 'Commercial Property', 'N/A': 'Other'
    }[exposure_group] as portfolio_segment,
    market_value as credit_limit,
    available_balance as off_bal_amount,
    account_balance - allocated_cash_collateral as interest_not_bought_to_account,
    exposure_at_default as on_balance_exposure_amt,
    1::double as credit_conversion_factor,
    available_balance + cashback_amount as credit_exposure_amount,
    credit_exposure_amount as capital_off_balance_amount,
    if(stage_of_ecl = 1, expected_credit_loss, 0) as stage1_ecl,
    if(stage_of_ecl = 1, pd, 0) as stage1_pd,
    if(stage_of_ecl = 1, lgd, 0) as stage1_lgd,
    if(stage_of_ecl = 2, expected_credit_loss, 0) as stage2_ecl,
    if(stage_of_ecl = 2, pd, 0) as stage2_pd,
    if(stage_of_ecl = 2, lgd, 0) as stage2_lgd,
    if(stage_of_ecl = 3, expected_credit_loss, 0) as stage3_ecl,
    if(stage_of_ecl = 3, pd, 0) as stage3_pd,
    if(stage_of_ecl = 3, lgd, 0) as stage3_lgd,
    stage3_ecl as impaired_net,
    funding_index + basis_cost + liquidity_rate as funding_cost_rate,
    if(lgd is null, null, least(lgd + 0.1 + if(lvr > 0.8, 0.05, 0), 0.9)) as stress_adjusted_lgd,
    stress_adjusted_pd * if(lgd > 0.8, 0.9, lgd + 0.1) * exposure_at_default as stress_loss_estimate,
    if(currency <> 'AUD', 0.1 * exposure_at_default, 0) as fx_shock_impact,
    if(exposure_group = 'CORP', 0.01, 0.005) * exposure_at_default as credit_spread_shock_impact,
    account_principal * 0.02 * term / 12 as interest_rate_shock_impact,
    case
        when industry_sector = 'UNSEC' then 'Unsecured Exposure'
        when industry_sector in ('PI', 'OTHER') then 'Other Secured Exposure'
        else if(_is_standard, 'Standard ', 'Non-standard ') || if(_is_commercial, 'Commercial Property', 'Residential Mortgage')
    end as regulatory_asset_class,
    regulatory_asset_class as exposure_class,
    if(industry_sector = 'RESI', if(_is_standard, 0.2, 0.35), if(_is_commercial and _is_standard, 0.45, 0.6))::double as regulatory_lgd,
    regulatory_pd * regulatory_lgd * exposure_at_default as basel_expected_loss,
    0.08 * total_rwa as capital_charge,
    if(exposure_group = 'CORP', 0.035, 0.025) * total_rwa as capital_buffer_impact,
    account_principal * risk_weight as risk_weighted_asset_lvr,
    case
        when account_type = 'Retail Loan' then '0 - Resi LVR'
        when account_source = 'FWD' then '1 - LVR Orig'
        else if(account_type = 'Business Loan', '2 - BB CR', 'Missing')
    end as lvr_source,
    interest_accrued + fees_charged - expected_credit_loss - funding_cost - operational_cost as _income,
    _income / nullif(capital_charge, 0) as raroc,
    if(arrears_days = 0, '0', if(arrears_days < 90, ['1-29', '30-59', '60-89'][greatest(arrears_days // 30, 0) + 1], '90+')) as arrears_bucket,
    case
        when stage_of_ecl < 3 then null
        when industry_sector = 'RESI' then 'Defaulted Resi Property'
        when account_provision <> 0 and allocated_cash_collateral < 0 then 'Other Defaulted Property > 0.2'
        else 'Other Defaulted Property < 0.2'
    end as defaulted_exposure_class,
    exposure_at_default / nullif(market_value, 0) as _used,
    if(_used <= 1, ['<=25%', '25-50%', '50-75%', '75-100%'][greatest(ceil(_used * 4), 1)::int], '>100%') as utilisation_bucket,
    if(market_value > 0, _used, 0) as ead_utilisation,
    if(exposure_at_default > 0, exposure_at_default / account_principal, null) as exposure_density,
    if(account_source = 'BBK' and account_principal > 1e6, 'Wholesale', 'Retail') as funding_source,
    if(account_source = 'BBK', total_group_exposure, 0) as total_business_group_exposure,
    ['General Corporate - SME Retail', 'General Corporate - SME Corporate', 'General Corporate - Other'] as _sizes,
    _sizes[if(total_business_group_exposure > 5e6, 3, if(total_business_group_exposure > 1.5e6, 2, 1))] as exposure_sub_class,
    _sizes[if(total_customer_exposure > 5e6, 3, if(total_customer_exposure > 1.5e6, 2, 1))] as asset_class_advanced
from risks
