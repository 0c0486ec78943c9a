select distinct * exclude (received_at), concat(runm, '/', ruid, '/', ruip) as user_key
from recent_edits
where rpageid in (select id from coords)
