with gaps as (
    select *, epoch_us(saved_at)
        - epoch_us(lag(saved_at) over (partition by user_key order by saved_at)) as gap
    from feed_edits
    where saved_at is not null
), numbered as (
    select *,
        count(*) filter (where gap > 1800e6) over (partition by user_key order by saved_at) as nth
    from gaps
)
select user_key, min(saved_at) as started_at, max(saved_at) as ended_at, count(*) as edits,
    count(distinct rpageid) as page_count
from numbered
group by user_key, nth
