with cells as (
    select 'retail_loans' as table_name, run_timestamp, to_json(t) as cells from retail_loans as t
    union all select 'business_loans', run_timestamp, to_json(t) from business_loans as t
    union all select 'retail_deposits', run_timestamp, to_json(t) from retail_deposits as t
    union all select 'business_deposits', run_timestamp, to_json(t) from business_deposits as t
    union all select 'ftp_inputs', run_timestamp, to_json(t) from ftp_inputs as t
    union all select 'stress_inputs', run_timestamp, to_json(t) from stress_inputs as t
    union all select 'fees_costs', run_timestamp, to_json(t) from fees_costs as t
    union all select 'simulated_parameters', run_timestamp, to_json(t) from simulated_parameters as t
),
fields as (
    select
        table_name,
        column_name as field_name,
        replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') as field_type,
        (count(*) over (partition by table_name))::int as field_count
    from information_schema.columns
)
select
    table_name, run_timestamp, field_name, field_type, field_count,
    count(*) as row_count,
    count(*) filter (json_type(cells, '$.' || field_name) = 'NULL') as null_count
from cells
join fields using (table_name)
group by all
