select
    run_timestamp,
    (row_number() over downwards)::int as threshold_no,
    pd as threshold,
    (sum(count(*)) over downwards)::bigint as flagged,
    (sum(sum(label)) over downwards)::bigint as true_positives,
    true_positives / flagged as "precision",
    true_positives / nullif(sum(sum(label)) over (partition by run_timestamp), 0) as recall
from {{scored_loans}}
group by run_timestamp, pd
window downwards as (partition by run_timestamp order by pd desc)
