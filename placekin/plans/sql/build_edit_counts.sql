select page, user_id, count(*)::int as edits
from densify_history
group by page, user_id
