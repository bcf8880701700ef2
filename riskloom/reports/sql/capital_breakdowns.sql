with members as (
    select
        run_timestamp, ead_on, ead_off, weight,
        unnest(['regulatory_asset_class', 'exposure_group', 'geographic_region', 'vintage']) as dimension,
        unnest([
            regulatory_asset_class, exposure_group, geographic_region,
            year(coalesce(date_of_origination, date_of_portfolio))::text
        ]) as group_value
    from {{capital_inputs}}
),
totals as (
    select
        run_timestamp, dimension, group_value,
        sum(ead_on) as ead_on, sum(ead_off) as ead_off, sum(ead_on * weight) as rwa_on, sum(ead_off * weight) as rwa_off
    from members
    group by all
)
select
    *,
    rwa_on + rwa_off as rwa_total,
    rwa_total / nullif(ead_on + ead_off, 0) as rwa_density,
    (row_number() over (partition by run_timestamp, dimension order by rwa_total desc, group_value nulls last))::int as rwa_rank,
    rwa_rank <= 10 as in_top_ten
from totals
