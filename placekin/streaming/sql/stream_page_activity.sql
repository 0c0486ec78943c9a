select rpageid, timezone('UTC', date_trunc('day', timezone('UTC', saved_at))) as day_start,
    count(*) as edits, count(distinct user_key) as users
from feed_edits
where saved_at is not null
group by rpageid, day_start
