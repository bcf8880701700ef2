with exposures as (
    select
        *,
        market_value - account_balance as undrawn,
        account_balance * advance_pct as advanced,
        if(is_loan, if(undrawn < 0, 0, undrawn) + abs(account_balance) + if(advanced < 0, 0, advanced), abs(account_balance))
            as total_account_exposure
    from {{accounts_with_feeds}}
)
select
    run_timestamp, account_id, customer_id, total_account_exposure,
    count(*) over peers as customer_accounts,
    if(customer_accounts > 1, 'Y', 'N') as cross_sell_flag,
    sum(total_account_exposure) over peers as total_group_exposure,
    avg(interest_rate) over peers as average_interest_rate,
    if(total_account_exposure is null, null, dense_rank() over (peers order by total_account_exposure desc nulls last))::int
        as exposure_dense_rank,
    coalesce(round((date_of_portfolio - min(date_of_origination) over peers) / 365, 2), 0) as relationship_years
from exposures
window peers as (partition by run_timestamp, customer_id)
