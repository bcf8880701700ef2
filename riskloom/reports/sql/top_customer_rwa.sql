with customers as (
    select run_timestamp, customer_id, count(*) as loans, sum(total_rwa) as total_rwa from {{loan_values}} group by all
)
select
    run_timestamp,
    (row_number() over (partition by run_timestamp order by total_rwa desc, customer_id))::int as rwa_rank,
    customer_id, loans, total_rwa,
    total_rwa / nullif(sum(total_rwa) over (partition by run_timestamp), 0) as rwa_share
from customers
where total_rwa is not null
qualify rwa_rank <= 10
