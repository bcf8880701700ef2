-- The rows of the four account tables as loaded, copies included.
select *, 'retail_loans' as table_name, true as is_loan from retail_loans
union all by name
select *, 'business_loans' as table_name, true as is_loan from business_loans
union all by name
select *, 'retail_deposits' as table_name, false as is_loan from retail_deposits
union all by name
select *, 'business_deposits' as table_name, false as is_loan from business_deposits
