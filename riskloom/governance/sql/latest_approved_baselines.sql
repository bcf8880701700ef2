select workspace_id, artifact, run_id, artifact_hash, approved_at, approved_by, count(*) over history as approval_count
from (select distinct * from approvals where status = 'APPROVED')
window history as (partition by workspace_id, artifact)
qualify row_number() over (
    history order by approved_at desc, run_id desc, artifact_hash desc nulls last, approved_by desc nulls last
) = 1
