-- One row per run and account.
select distinct * from {{account_rows}}
