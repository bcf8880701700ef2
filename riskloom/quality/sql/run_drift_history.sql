with manifest as (select * from {{table_manifest}}),
grid as (
    select
        run_timestamp,
        lag(run_timestamp) over (order by run_timestamp) as previous_run,
        unnest([
            'retail_loans', 'business_loans', 'retail_deposits', 'business_deposits',
            'ftp_inputs', 'stress_inputs', 'fees_costs', 'simulated_parameters'
        ]) as table_name
    from (select distinct run_timestamp from manifest)
),
states as (
    select table_name, run_timestamp, max(row_count) as size, list(field_name) filter (null_count > 0) as with_nulls
    from manifest
    group by all
),
compared as (
    select
        grid.table_name, grid.run_timestamp, previous_run,
        coalesce(earlier.size, 0) as previous_rows,
        coalesce(later.size, 0) as current_rows,
        abs(current_rows - previous_rows) / greatest(previous_rows, 1) as row_variance,
        list_sort(list_filter(
            coalesce(later.with_nulls, []), lambda name: not list_contains(coalesce(earlier.with_nulls, []), name)
        )) as nulls_introduced,
        if(row_variance > 0.2, 'block', if(row_variance > 0.05 or len(nulls_introduced) > 0, 'alert', 'stable')) as verdict
    from grid
    left join states as later on later.table_name = grid.table_name and later.run_timestamp = grid.run_timestamp
    left join states as earlier on earlier.table_name = grid.table_name and earlier.run_timestamp = previous_run
    where previous_run is not null
)
select *, bool_or(verdict = 'block') over (partition by run_timestamp) as run_blocked from compared
