with quantized as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored as (
    select asked.vec_id as query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::bigint as score
    from quantized asked join quantized found on asked.vec_id <> found.vec_id
    where asked.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
