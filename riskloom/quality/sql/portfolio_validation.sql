with checks as (
    select
        run_timestamp, lvr,
        unnest(['lvr_out_of_bounds', 'business_lvr_gt_80']) as rule_name,
        unnest([true, table_name = 'business_loans']) as is_covered,
        unnest([lvr < 0 or lvr > 1.5, lvr > 0.8]) as is_broken
    from {{loan_values}}
)
select
    run_timestamp, rule_name,
    count(*) filter (is_covered) as loans,
    count(*) filter (is_covered and lvr is null) as "unknown",
    count(*) filter (is_covered and is_broken) as violations,
    violations = 0 as passed
from checks
group by run_timestamp, rule_name
