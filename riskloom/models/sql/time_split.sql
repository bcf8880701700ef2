select
    run_timestamp, account_id, date_of_portfolio,
    row_number() over (order by date_of_portfolio, run_timestamp, account_id) as row_position,
    if(row_position * 5 <= count(*) over () * 4, 'train', 'validation') as split_name
from {{distinct_accounts}}
