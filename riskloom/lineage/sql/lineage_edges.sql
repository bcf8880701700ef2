with items as (select * from {{model_items}}),
supplied as (
    select workspace_id, model, step, item_no, field_name, null as star_source
    from items
    where kind in ('column', 'field') and field_name is not null
    union all
    select workspace_id, model, items.step, item_no, fields.field_name, star_source
    from items join {{step_fields}} as fields using (workspace_id, model)
    where kind = 'star' and fields.step = star_source
),
computed as (
    select *, list_filter(inputs, lambda i: i.source_step is not null and i.source_field is not null) as known
    from items
    where kind = 'field' and field_name is not null
)
select workspace_id, model, step, field_name, upper(used.source_step) as source_step, upper(used.source_field) as source_field
from (select *, unnest(if(len(known) > 0, known, [null])) as used from computed)
union
select workspace_id, model, step, field_name, star_source, field_name
from supplied
qualify item_no = min(item_no) over (partition by workspace_id, model, step, field_name) and star_source is not null
