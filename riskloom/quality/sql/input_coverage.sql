with fed as (
    select feed, run_timestamp, account_id, count(*) as copies
    from (
        select 'ftp_inputs' as feed, run_timestamp, account_id from ftp_inputs
        union all select 'stress_inputs', run_timestamp, account_id from stress_inputs
        union all select 'fees_costs', run_timestamp, account_id from fees_costs
        union all select 'simulated_parameters', run_timestamp, account_id from simulated_parameters
    )
    group by all
),
accounts as (select run_timestamp, account_id, is_loan from {{distinct_accounts}}),
grid as (
    select *, unnest(['ftp_inputs', 'stress_inputs', 'fees_costs', 'simulated_parameters']) as feed
    from (select run_timestamp, account_id from accounts union select run_timestamp, account_id from fed)
)
select
    run_timestamp, feed,
    count(is_loan) as accounts,
    count(is_loan) filter (copies is not null) as "matched",
    count(is_loan) filter (copies is null) as missing,
    count(*) filter (is_loan and copies is null) as missing_loans,
    count(copies) filter (is_loan is null) as orphans,
    coalesce(sum(copies - 1), 0)::bigint as repeated_rows
from grid
left join accounts using (run_timestamp, account_id)
left join fed using (feed, run_timestamp, account_id)
group by all
