with largest as (
    select *, count(*) over customer as loans
    from (select distinct * from retail_loans where offset_flag = 'Y')
    window customer as (partition by run_timestamp, customer_id)
    qualify row_number() over (customer order by account_balance desc nulls last, account_id) = 1
)
select
    run_timestamp, deposit.account_id, customer_id,
    loans is not null as has_offset_loan,
    coalesce(loans, 0) as offset_loans,
    largest.account_id as loan_account_id,
    largest.number_id as loan_number_id,
    largest.account_balance as loan_balance
from {{distinct_accounts}} as deposit
left join largest using (run_timestamp, customer_id)
where not is_loan
