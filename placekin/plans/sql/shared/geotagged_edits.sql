select *
from keyed_revisions
where rpageid in (select id from coords)
