select id, title, lat, lng, 'kept' as outcome
from single_coords
anti join stream_latest_coordinates using (id)
union all
select id, title, lat, lng, if(id in (select id from coords), 'updated', 'inserted')
from stream_latest_coordinates
where lat is not null
