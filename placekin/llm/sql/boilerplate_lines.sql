-- Per document, its lines, those that ten documents share, and a digest of the others.
with split as (
    select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents
), numbered as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as place from split
), keyed as (
    select *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) as line_key
    from numbered
), judged as (
    select *, line_key <> '' and count(distinct doc_id) over (partition by line_key) >= 10 as goes
    from keyed
)
select doc_id, count(*) as n_lines, count(*) filter (goes) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not goes), '')) as kept_sha256
from judged group by doc_id
