select rpageid as id, rid, rtitle as title, lat, lng
from article_texts
left join extract_coordinates using (rid)
where rpageid is not null
qualify row_number() over (partition by rpageid order by rid desc) = 1
