with holders as (
    select *, date_of_portfolio - if(age between 0 and 150, age, null) * 365 as birth from {{distinct_accounts}}
)
select
    run_timestamp, account_id,
    case
        when birth is null then null
        when is_loan then greatest(birth + 18 * 365, date_of_portfolio - 30 * 365)
        else birth + 12 * 365
    end as earliest_date,
    if(earliest_date >= date_of_portfolio, 1, date_of_portfolio - earliest_date)::int as allowed_days,
    case
        when earliest_date is null or date_of_origination is null then 'unknown'
        when date_of_origination > date_of_portfolio then 'future'
        when date_of_origination < earliest_date then 'too_early'
        else 'ok'
    end as date_status
from holders
