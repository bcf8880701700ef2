with recursive split as (
    select doc_id, count(*) as n_rows, regexp_extract_all(
        translate(coalesce(any_value(text), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as words
    from documents
    group by doc_id
), shingles as (
    select distinct doc_id, array_to_string(words[first_word:first_word + 3], ' ') as shingle
    from split, range(1, greatest(len(words) - 3, least(len(words), 1)) + 1) as starts(first_word)
), sizes as (
    select doc_id, any_value(n_rows) as n_rows, count(shingle) as n_shingles
    from split left join shingles using (doc_id)
    group by doc_id
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as shingles
    from shingles a join shingles b using (shingle)
    group by all
), links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shingles >= 80 * (a.n_shingles + b.n_shingles - shingles)
), reached(doc_id, root) as (
    select doc_id, doc_id from sizes
    union
    select other, root from reached join links on one = doc_id
)
select doc_id, n_shingles, min(root) as component_id, min(root) = doc_id as kept, n_rows
from sizes join reached using (doc_id)
group by doc_id, n_shingles, n_rows
