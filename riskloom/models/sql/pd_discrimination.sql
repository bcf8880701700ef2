with loans as (select * from {{scored_loans}}),
totals as (
    select run_timestamp, count(*) as loans, sum(label)::bigint as positives, avg(label) as share, avg((pd - label) ** 2) as brier
    from loans
    group by all
),
-- The rank-sum form of the ROC area, with tied loans at their mean rank.
ranks as (
    select run_timestamp, sum(label * place) as rank_sum
    from (
        select
            *,
            rank() over (partition by run_timestamp order by pd) + (count(*) over (partition by run_timestamp, pd) - 1) / 2 as place
        from loans
    )
    group by all
),
areas as (
    select run_timestamp, sum(strip) as pr_auc
    from (
        select
            run_timestamp,
            (recall - lag(recall, 1, 0) over curve) * ("precision" + lag("precision", 1, 1) over curve) / 2 as strip
        from {{pd_precision_recall}}
        window curve as (partition by run_timestamp order by threshold_no)
    )
    group by all
)
select
    run_timestamp, loans, positives,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (loans - positives), 0) as roc_auc,
    pr_auc, brier,
    if(share > 0 and share < 0.5, (1 - share) / share, 1) as class_weight
from totals join ranks using (run_timestamp) join areas using (run_timestamp)
