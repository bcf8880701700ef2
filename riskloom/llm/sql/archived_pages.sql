with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), compared as (
    select *, min(page_id) over (partition by payload_digest) as first_id,
        coalesce(payload_bytes >= 100 and page_id > first_id, false) as is_revisit
    from payloads
)
select page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') as record_type, if(is_revisit, first_id, null) as refers_to
from compared
