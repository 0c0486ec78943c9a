select shard, count(*) as total_lines,
    count(*) filter (where status != 'ok') as rejected,
    count(*) filter (where status = 'ok' and geotagged) as kept,
    count(*) filter (where status = 'ok' and not geotagged) as pruned
from (select *, rpageid in (select id from coords) as geotagged from read_revision_lines)
join revision_lines using (line_id)
group by shard
