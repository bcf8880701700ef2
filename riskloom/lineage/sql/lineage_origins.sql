with recursive items as (select * from {{model_items}}),
last_steps as (select workspace_id, model, arg_max(step, item_no) as step from items group by all),
table_columns as (
    select distinct items.workspace_id, items.model, items.step, field_name, other.model as producer, other.step as last_step
    from items
    left join last_steps as other
        on other.workspace_id = items.workspace_id and upper(other.model) = items.step and other.model <> items.model
    where kind = 'column' and field_name is not null
),
links as (
    select workspace_id, [model, step, field_name] as here, [model, source_step, source_field] as there, 0 as cost
    from {{lineage_edges}}
    where source_step is not null
    union all
    select workspace_id, [model, step, field_name], [producer, last_step, field_name], 1
    from table_columns
    where producer is not null
),
-- No shortest walk makes more moves than its workspace has.
limits as (select workspace_id, sum(cost) as most_hops from links group by all),
walks as (
    select workspace_id, model, field_name, [model, step, field_name] as here, 0 as hops
    from {{step_fields}} semi join last_steps using (workspace_id, model, step)
    union
    select workspace_id, model, field_name, there, hops + cost
    from walks join links using (workspace_id, here) join limits using (workspace_id)
    where hops + cost <= most_hops
)
select workspace_id, walks.model, walks.field_name, here[2] as origin_table, here[3] as origin_column, min(hops) as model_hops
from walks join table_columns as landing using (workspace_id)
where producer is null and here = [landing.model, landing.step, landing.field_name]
group by all
