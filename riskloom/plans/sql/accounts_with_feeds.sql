-- Every account beside the values of the four side feeds.
select *
from {{distinct_accounts}}
left join (select distinct * from simulated_parameters) using (account_id, run_timestamp)
left join (select distinct * exclude (date_of_portfolio) from fees_costs) using (account_id, run_timestamp)
left join (select distinct * exclude (date_of_portfolio) from ftp_inputs) using (account_id, run_timestamp)
left join (
    select distinct * exclude (date_of_portfolio) rename (monthly_deposit_frequency as stress_deposit_frequency)
    from stress_inputs
) using (account_id, run_timestamp)
