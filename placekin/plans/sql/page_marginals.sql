select rpageid, count(*) as edits, count(distinct user_key) as users
from geotagged_edits
group by rpageid
