with typed as (
    select
        *,
        if(account_type like '%Deposit%', 'Deposit', 'Loan') as type_of_account,
        if(account_type like '%Business%', 'BBK', 'RTE') as expected_source
    from {{distinct_accounts}}
)
select
    run_timestamp, account_type, type_of_account, expected_source,
    count(*) as accounts,
    count(*) filter (account_source <> expected_source) as wrong_source,
    count(*) filter (number_id <> account_id || expected_source) as wrong_number,
    count(*) filter (sign(account_balance) = if(type_of_account = 'Loan', -1, 1)) as wrong_sign
from typed
group by all
