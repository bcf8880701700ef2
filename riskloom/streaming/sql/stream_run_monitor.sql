select
    table_name, run_timestamp,
    sum(copies)::bigint as rows_received,
    count(*) as accounts,
    count(*) - count(account_balance) as null_balances,
    sum(account_balance) as total_balance
from (select table_name, run_timestamp, account_id, account_balance, count(*) as copies from {{account_rows}} group by all)
group by all
