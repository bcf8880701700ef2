with newest as (select workspace_id, max(run_id) as run_id from workspace_files group by all),
runs as (
    select
        *,
        (
            select a.run_id
            from approvals as a
            where a.workspace_id = newest.workspace_id and a.run_id < newest.run_id and artifact = 'code' and status = 'APPROVED'
            order by approved_at desc, a.run_id desc
            limit 1
        ) as baseline_run_id
    from newest
),
files as (select workspace_id, run_id as snapshot, file_path, file_hash from {{model_files}}),
later as (select * from runs join files using (workspace_id) where snapshot = run_id),
earlier as (select * from runs join files using (workspace_id) where snapshot = baseline_run_id)
select
    workspace_id, file_path, run_id,
    coalesce(later.baseline_run_id, earlier.baseline_run_id) as baseline_run_id,
    later.file_hash as current_hash,
    earlier.file_hash as baseline_hash,
    case
        when baseline_hash is null then 'added'
        when current_hash is null then 'deleted'
        else if(current_hash = baseline_hash, 'unchanged', 'modified')
    end as change,
    count(baseline_hash) over workspace = 0 as is_bootstrap,
    bool_or(change <> 'unchanged') over workspace and not is_bootstrap as is_blocking
from later
full join earlier using (workspace_id, run_id, file_path)
window workspace as (partition by workspace_id)
