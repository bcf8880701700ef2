with recursive items as (select * from {{model_items}} where kind in ('field', 'star')),
steps as (select distinct workspace_id, model, step from items),
links as (
    select distinct workspace_id, model, step, parent
    from (
        select *, unnest(if(kind = 'star', [star_source], list_transform(inputs, lambda i: upper(i.source_step)))) as parent
        from items
    )
    semi join (select workspace_id, model, step as parent from steps) using (workspace_id, model, parent)
    where parent <> step
),
-- Only a cycle allows a walk with as many links as the model has steps.
walks as (
    select *, step as origin, 0 as links_taken, count(*) over (partition by workspace_id, model) as size from steps
    union
    select workspace_id, model, links.step, origin, links_taken + 1, size
    from walks join links using (workspace_id, model)
    where parent = walks.step and links_taken < size
),
arriving as (
    select
        workspace_id, model, step,
        if(max(links_taken) < max(size), max(links_taken), null) as depth,
        count(distinct origin) - 1 as ancestors
    from walks
    group by all
),
leaving as (select workspace_id, model, origin as step, count(distinct walks.step) - 1 as descendants from walks group by all),
listed as (select workspace_id, model, step, list(parent order by parent) as parents from links group by all)
select workspace_id, model, step, coalesce(parents, []) as parents, depth, ancestors, descendants
from arriving
join leaving using (workspace_id, model, step)
left join listed using (workspace_id, model, step)
