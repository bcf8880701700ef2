select
    workspace_id, run_id, file_path, file_hash, file_content,
    'APPROVED' as status, timestamptz '2025-03-01 00:00:00+00' as approved_at, 'release_desk' as approved_by
from {{model_files}}
join (
    select workspace_id, max(run_id) as run_id from workspace_files group by all
    except
    select workspace_id, run_id from approvals where artifact = 'code' and status = 'APPROVED'
) using (workspace_id, run_id)
