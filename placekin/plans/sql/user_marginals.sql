select user_key, count(*) as edits, count(distinct rpageid) as df
from geotagged_edits
group by user_key
