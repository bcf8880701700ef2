select * from {{loan_values}}
union all by name
select * from {{deposit_values}}
