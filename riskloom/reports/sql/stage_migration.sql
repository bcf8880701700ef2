with states as (
    select account_id, date_trunc('month', date_of_portfolio)::date as month_start, stage_of_ecl::text as stage, account_balance
    from {{common_values}}
    where is_loan
    qualify row_number() over (partition by account_id, month_start order by run_timestamp desc) = 1
),
opening as (select * replace ((month_start + interval 1 month)::date as month_start) from states)
select
    month_start,
    coalesce(opening.stage, 'new') as from_stage,
    coalesce(states.stage, 'closed') as to_stage,
    count(*) as loans,
    sum(opening.account_balance) as opening_balance,
    sum(states.account_balance) as closing_balance
from opening
full join states using (account_id, month_start)
where month_start in (select month_start from states intersect select month_start from opening)
group by all
