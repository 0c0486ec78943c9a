select *
from feed_edits
where rid not in (select rid from revisions)
