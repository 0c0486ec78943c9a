select id, page, title, lat, lng
from coords
left join dense_page_ids on rpageid = id
