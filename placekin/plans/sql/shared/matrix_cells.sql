select rpageid, user_key, count(*) as edits, count(*) over (partition by user_key) as df
from geotagged_edits
group by rpageid, user_key
