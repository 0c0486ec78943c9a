-- Per document, the words that lie in 13 consecutive words of a benchmark item, or in a whole one.
with texts as (
    select doc_id, null as item_id, text from documents
    union all select null, item_id, text from benchmark
), worded as (
    select doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
), spans as (
    select distinct least(len(words), 13) as span from worded where doc_id is null and len(words) > 0
), phrases as (
    select doc_id, item_id, span, unnest(range(1, len(words) - span + 2)) as place,
        unnest([array_to_string(words[i:i + span - 1], ' ')
            for i in range(1, len(words) - span + 2)]) as phrase
    from worded, spans where doc_id is not null or span = least(len(words), 13)
), hit_words as (
    select d.doc_id, b.item_id::varchar as item, unnest(range(d.place, d.place + d.span)) as word
    from phrases d join phrases b using (phrase) where d.doc_id is not null and b.doc_id is null
), tallies as (
    select doc_id, count(distinct word) as hits, count(distinct item) as items,
        string_agg(distinct item, ',' order by item) as listed
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hits, 0) as n_hit, coalesce(items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, n_hit > 0 and 20 * n_hit >= n_words as contaminated
from worded left join tallies using (doc_id) where doc_id is not null
