with numbered as (
    select
        workspace_id, artifact,
        row_number() over history as seq,
        run_id, approved_at, approved_by,
        artifact_hash as approved_hash,
        lag(run_id) over history as baseline_run_id,
        lag(artifact_hash) over history as baseline_hash
    from (select distinct * from approvals where status = 'APPROVED')
    window history as (
        partition by workspace_id, artifact order by approved_at, run_id, artifact_hash nulls first, approved_by nulls first
    )
)
select
    *,
    case
        when seq = 1 then 'bootstrap'
        when approved_hash is null or baseline_hash is null then 'unknown'
        else if(approved_hash = baseline_hash, 'unchanged', 'changed')
    end as drift_status,
    (
        select arg_max(docs.run_id, docs.seq)
        from numbered as docs
        where docs.artifact = 'docs' and docs.workspace_id = this.workspace_id and docs.approved_at <= this.approved_at
    ) as published_docs_run_id
from numbered as this
