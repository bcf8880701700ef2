with accounts as (
    select
        *,
        case
            when account_source = 'RTE' and (lvr > 0.80005) is not true then 0.75
            when account_source = 'BBK' and account_balance > 1000000 then 1
            else 0.5
        end as weight,
        if(interest_accrued + account_balance < 0, 0, interest_accrued + account_balance) - (base_rate + addon_rate) as off,
        if(is_loan, 0.08 * (exposure_at_default * weight + if(off < 0, 0, off) * weight), null) as charge,
        funding_index + basis_cost + liquidity_rate as rate,
        if(rate is null, null, abs(account_balance)) as size
    from {{snapshot_values}}
)
select
    run_timestamp,
    customer_id,
    count(*) filter (is_loan) as loans,
    count(*) filter (not is_loan) as deposits,
    sum(
        coalesce(interest_accrued, 0) + coalesce(fees_charged, 0)
            - coalesce(expected_credit_loss, 0) - coalesce(funding_cost, 0) - coalesce(operational_cost, 0)
    ) as risk_adjusted_income,
    sum(charge) as capital_charge,
    count(*) filter (is_loan and charge is null) as loans_without_charge,
    risk_adjusted_income / nullif(capital_charge, 0) as raroc,
    sum(rate * size) filter (is_loan) / nullif(sum(size) filter (is_loan), 0) as loan_funding_rate,
    sum(rate * size) filter (not is_loan) / nullif(sum(size) filter (not is_loan), 0) as deposit_funding_rate
from accounts
group by run_timestamp, customer_id
