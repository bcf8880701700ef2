with accounts as (select *, date_trunc('month', date_of_portfolio) as month_start from {{distinct_accounts}}),
outcomes as (
    select account_id, month_start - interval 1 month as month_start, account_balance as actual
    from accounts
    qualify run_timestamp = max(run_timestamp) over (partition by account_id, accounts.month_start)
),
errors as (
    select run_timestamp, accounts.account_type, actual, actual - balance_next_month as residual
    from {{next_balance_projection}}
    join accounts using (run_timestamp, account_id)
    join outcomes using (account_id, month_start)
    where residual is not null
)
select
    run_timestamp, account_type,
    count(*) as accounts,
    avg(residual) as mean_residual,
    avg(abs(residual)) as mae,
    sqrt(avg(residual ** 2)) as rmse,
    if(count(distinct actual) > 1, 1 - avg(residual ** 2) / var_pop(actual), null) as r2
from errors
group by all
