with written as (
    select
        unnest(['stg_' || table_name, 'master_accounts', 'mart_account_summary', 'mart_capital_summary']) as table_name,
        run_timestamp, customer_id, exposure_at_default
    from (select * from {{loan_values}} union all by name select * from {{deposit_values}})
    union all
    select 'mart_customer_summary', run_timestamp, customer_id, total_ead from {{mart_customer_summary}}
)
select
    table_name, run_timestamp,
    count(*) as row_count, count(distinct customer_id) as customers, sum(exposure_at_default) as total_ead
from written
group by all
