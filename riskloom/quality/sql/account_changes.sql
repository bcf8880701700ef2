with states as (select table_name, run_timestamp, account_id, to_json(t) as cells from {{distinct_accounts}} as t),
runs as (
    select run_timestamp, lag(run_timestamp) over (order by run_timestamp) as previous_run
    from (select distinct run_timestamp from states)
    qualify previous_run is not null
),
earlier as (
    select table_name, runs.*, account_id, cells from states join runs on states.run_timestamp = runs.previous_run
),
later as (select * from states join runs using (run_timestamp))
select
    table_name, run_timestamp, account_id, previous_run,
    if(earlier.cells is null, 'added', if(later.cells is null, 'removed', 'modified')) as change,
    if(change = 'modified', list_sort(list_filter(
        json_keys(later.cells),
        lambda name: name not in ('run_timestamp', 'date_of_portfolio')
            and json_extract(earlier.cells, '$.' || name)::text <> json_extract(later.cells, '$.' || name)::text
    )), []) as changed_fields
from earlier
full join later using (table_name, run_timestamp, previous_run, account_id)
where change <> 'modified' or len(changed_fields) > 0
