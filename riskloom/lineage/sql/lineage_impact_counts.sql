with recursive edges as (
    select workspace_id, model, [source_step, source_field] as used, [step, field_name] as made from {{lineage_edges}}
),
reach as (
    select workspace_id, model, node as origin, node
    from (select workspace_id, model, unnest([used, made]) as node from edges)
    where node[1] is not null
    union
    select workspace_id, model, origin, made from reach join edges using (workspace_id, model) where node = used
),
upstream as (select workspace_id, model, node, count(*) - 1 as upstream_fields from reach group by all),
downstream as (
    select
        workspace_id, model, origin,
        count(*) - 1 as downstream_fields,
        count(distinct node[1]) filter (node <> origin) as downstream_steps
    from reach
    group by all
)
select workspace_id, model, node[1] as step, node[2] as field_name, upstream_fields, downstream_fields, downstream_steps
from upstream join downstream using (workspace_id, model)
where node = origin
