select page, user_id, rtime
from geotagged_edits
join dense_page_ids using (rpageid)
join dense_user_ids using (user_key)
