select *, concat(runm, '/', ruid, '/', ruip) as user_key
from revisions
