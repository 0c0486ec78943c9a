select rid, rpageid, user_key, saved_at
from feed_edits
