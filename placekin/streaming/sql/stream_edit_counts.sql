select rpageid, user_key, count(*) as edits, max(saved_at) as last_saved_at
from feed_edits
group by rpageid, user_key
