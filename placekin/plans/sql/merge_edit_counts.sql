select rpageid, user_key, count(*) as edits, count(*) filter (where is_new) as added
from (
    select rpageid, user_key, false as is_new from geotagged_edits
    union all
    select rpageid, user_key, true from new_feed_edits
)
group by rpageid, user_key
