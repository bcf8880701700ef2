with states as (
    select
        account_id, date_trunc('month', date_of_portfolio)::date as month_start,
        exposure_group, pd, lgd, exposure_at_default as exposure, expected_credit_loss as loss
    from {{loan_values}}
    qualify row_number() over (partition by account_id, month_start order by run_timestamp desc) = 1
),
opening as (select * replace ((month_start + interval 1 month)::date as month_start) from states),
moves as (
    select
        month_start,
        coalesce(b.exposure_group, a.exposure_group) as exposure_group,
        coalesce(a.loss, 0) as opening_loss,
        coalesce(b.loss, 0) as closing_loss,
        case
            when a.exposure_group is null then 'new'
            when b.exposure_group is null then 'closed'
            when a.loss is null or b.loss is null then 'unknown'
            else 'split'
        end as cause,
        (b.exposure - a.exposure) * a.pd * a.lgd as by_exposure,
        b.exposure * (b.pd - a.pd) * a.lgd as by_pd,
        b.exposure * b.pd * (b.lgd - a.lgd) as by_lgd
    from opening a
    full join states b using (account_id, month_start)
    where month_start in (select month_start from states intersect select month_start from opening)
)
select
    month_start,
    exposure_group,
    count(*) as loans,
    sum(opening_loss) as opening_ecl,
    sum(if(cause = 'new', closing_loss - opening_loss, 0)) as new_effect,
    sum(if(cause = 'closed', closing_loss - opening_loss, 0)) as closed_effect,
    sum(if(cause = 'unknown', closing_loss - opening_loss, 0)) as unknown_effect,
    sum(if(cause = 'split', by_exposure, 0)) as exposure_effect,
    sum(if(cause = 'split', by_pd, 0)) as pd_effect,
    sum(if(cause = 'split', by_lgd, 0)) as lgd_effect,
    sum(closing_loss) as closing_ecl
from moves
group by all
