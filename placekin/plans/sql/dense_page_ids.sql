select rpageid, row_number() over (order by count(*) desc, rpageid)::int as page, count(*) as edits
from geotagged_edits
group by rpageid
