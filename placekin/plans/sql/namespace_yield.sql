select rpagens,
    count(*) as all_rows,
    count(distinct rpageid) as all_pages,
    count(distinct user_key) as all_users,
    count(*) filter (where kept) as kept_rows,
    count(distinct rpageid) filter (where kept) as kept_pages,
    count(distinct user_key) filter (where kept) as kept_users
from (select *, rpageid in (select id from coords) as kept from keyed_revisions)
group by rpagens
