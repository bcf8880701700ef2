select
    run_timestamp, exposure_group, stage_of_ecl,
    count(*) as loans,
    count(*) - count(expected_credit_loss) as loans_without_ecl,
    sum(account_balance) as total_balance,
    sum(exposure_at_default) as total_ead,
    sum(expected_credit_loss) as total_ecl,
    avg(pd) as average_pd,
    avg(lgd) as average_lgd,
    total_ecl / nullif(total_ead, 0) as coverage
from {{loan_values}}
group by run_timestamp, exposure_group, stage_of_ecl
