select
    loan.run_timestamp, loan.account_id, loan.customer_id, loan.linked_deposit_account,
    case
        when count(loan.linked_deposit_account) = 0 then 'missing'
        when count(deposit.account_id) = 0 then 'unknown'
        when not bool_or(deposit.customer_id = loan.customer_id) then 'other_customer'
        when bool_or(
            deposit.customer_id = loan.customer_id and deposit.account_balance is not distinct from loan.linked_deposit_balance
        ) then 'ok'
        else 'balance_differs'
    end as link_status
from retail_loans as loan
left join (select * from {{account_rows}} where not is_loan) as deposit
    on deposit.run_timestamp = loan.run_timestamp and deposit.number_id = loan.linked_deposit_account
where loan.offset_flag = 'Y'
group by all
