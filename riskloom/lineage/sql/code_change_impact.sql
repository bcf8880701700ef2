with recursive reads as (
    select *, count(*) over (partition by workspace_id) as most_reads
    from (select distinct workspace_id, lower(step) as model, lower(model) as reader from model_fields where kind = 'column')
),
walks as (
    select workspace_id, lower(regexp_extract(file_path, '([^/]*)\.sql$', 1)) as cause, cause as model, 0 as distance
    from {{code_drift_check}}
    where change <> 'unchanged'
    union
    select workspace_id, cause, reader, distance + 1
    from walks join reads using (workspace_id, model)
    where distance < most_reads
)
select workspace_id, model, min(distance) as distance, list_sort(list(distinct cause)) as causes
from walks
group by all
