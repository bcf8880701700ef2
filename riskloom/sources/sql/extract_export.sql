-- The manifest says which columns an extract has; a null and an empty text are both an empty field.
with fields as (select table_name as extract_name, list(distinct field_name) as names from {{table_manifest}} group by all),
lines as (
    select
        run_timestamp, full_name, to_json(t) as cells,
        unnest([
            map {
                'Retail Loan': 'retail_loans', 'Business Loan': 'business_loans',
                'Retail Deposit': 'retail_deposits', 'Business Deposit': 'business_deposits'
            }[account_type],
            'ftp_inputs', 'stress_inputs', 'fees_costs', 'simulated_parameters'
        ]) as extract_name
    from {{accounts_with_feeds}} as t
),
cells as (
    select
        run_timestamp, extract_name, name, len(names) as width,
        json_extract_string(cells, '$.' || if(extract_name = 'stress_inputs', replace(name, 'monthly_', 'stress_'), name)) as text
    from (select *, unnest(names) as name from lines join fields using (extract_name))
)
select
    run_timestamp, extract_name,
    count(*) filter (name = 'account_id') as row_count,
    max(width)::int as column_count,
    count(*) filter (coalesce(text, '') = '') as empty_fields,
    coalesce(sum(length(text)) filter (name = 'full_name'), 0)::bigint as name_chars
from cells
group by all
