with recursive usable as (
    select vec_id, label, embedding::double[] as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        and len(list_filter(embedding, lambda x: x <> 0)) > 0
), links as (
    select a.vec_id as one, b.vec_id as other
    from usable a join usable b on a.label = b.label and len(a.vector) = len(b.vector) and a.vec_id <> b.vec_id
    where list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, root) as (
    select vec_id, vec_id from embeddings
    union
    select other, root from reached join links on one = vec_id
)
select
    vec_id,
    (select count(*) from links where one = vec_id) as n_links,
    min(root) as component_id,
    min(root) = vec_id as kept
from reached
group by vec_id
