-- Only business loans carry the business parameters.
select columns(
    lambda name: name[1] <> '_'
    and name not in ('table_name', 'is_loan', 'linked_loan_account', 'linked_loan_balance')
    and name not like '%deposit_frequency'
)
from (
    select * replace (
        if(table_name = 'business_loans', debt_service_ratio, null) as debt_service_ratio,
        if(table_name = 'business_loans', dev_cost_ratio, null) as dev_cost_ratio,
        if(table_name = 'business_loans', annual_review_date, null) as annual_review_date,
        if(table_name = 'business_loans', rating_date, null) as rating_date,
        if(table_name = 'business_loans', insurance_expiry_date, null) as insurance_expiry_date
    )
    from {{loan_values}}
)
