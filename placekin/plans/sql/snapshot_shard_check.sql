with named as (
    select page_xml, unnest(regexp_extract(dump_path,
        '-(\d{8})-stub-meta-history([1-9]|1\d|2[0-7])\.xml\.gz$', ['snapshot', 'number']))
    from history_dump
), counted as (
    select s.snapshot, shard::int as shard, count(number) as records,
        coalesce(sum(strlen(page_xml)), 0)::bigint as xml_bytes,
        bool_and(count(number) > 0) over (partition by s.snapshot) as is_complete
    from (select distinct snapshot from named where snapshot != '') s
    cross join range(1, 28) shards(shard)
    left join named n on n.snapshot = s.snapshot and number = shard::varchar
    group by s.snapshot, shard
)
select *,
    snapshot is not distinct from max(snapshot) filter (where is_complete) over () as is_chosen
from counted
