select
    run_timestamp,
    (round(pd * 1000)::int - 1) // 100 as bin_no,
    count(*) as loans,
    sum(label)::bigint as positives,
    avg(pd) as mean_pd,
    avg(label) as positive_rate
from {{scored_loans}}
group by all
