with pairs as (
    select
        run_timestamp, account_id, w.account_type,
        unnest([
            'lvr', 'monthly_rate', 'monthly_repayment', 'interest_accrued', 'exposure_at_default',
            'pd', 'lgd', 'expected_credit_loss', 'stage_of_ecl'
        ]) as field_name,
        unnest([
            w.lvr, w.monthly_rate, w.monthly_repayment, w.interest_accrued, w.exposure_at_default,
            w.pd, w.lgd, w.expected_credit_loss, w.stage_of_ecl
        ]) as a,
        unnest([
            s.lvr, s.monthly_rate, s.monthly_repayment, s.interest_accrued, s.exposure_at_default,
            s.pd, s.lgd, s.expected_credit_loss, s.stage_of_ecl
        ]) as b
    from {{master_accounts}} as w
    join {{portfolio_build}} as s using (run_timestamp, account_id)
)
select
    run_timestamp, account_type, field_name,
    count(*) filter (a is null and b is null) as both_null,
    count(*) filter ((a is null) <> (b is null)) as one_null,
    count(*) filter (agrees) as agreeing,
    count(*) filter (not agrees) as differing,
    max(abs(a - b)) filter (not agrees) as max_difference,
    min(account_id) filter (not agrees) as example_account_id
from (select *, abs(a - b) <= 1e-6 * greatest(abs(a), abs(b), 1) as agrees from pairs)
group by all
