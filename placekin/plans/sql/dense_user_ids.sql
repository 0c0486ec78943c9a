select user_key, row_number() over (order by count(*) desc, user_key)::int as user_id,
    count(*) as edits
from geotagged_edits
group by user_key
