with versions as (
    select workspace_id, run_id, max(approved_at) as approved_at
    from approvals
    where artifact = 'docs' and status = 'APPROVED'
    group by all
),
files as (
    select workspace_id, run_id, file_path[8:] as file_name, strlen(file_content) as byte_count, sha256(file_content) as file_hash
    from workspace_files
    where starts_with(file_path, 'target/') and not list_has_any(string_split(file_path, '/'), ['', '.', '..'])
)
select
    workspace_id, run_id, file_name, byte_count, file_hash,
    file_name is not null
        and rank() over (partition by workspace_id order by file_name is null, approved_at desc, run_id desc) = 1 as is_latest
from versions
left join files using (workspace_id, run_id)
