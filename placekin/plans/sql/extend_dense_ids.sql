with published as (
    select 'page' as kind, rpageid as natural_key, page as dense_id from dense_page_ids
    union all
    select 'user', user_key, user_id from dense_user_ids
)
select *, false as is_new from published
union all
select kind, natural_key,
    ((select count(*) from published p where p.kind = n.kind)
        + row_number() over (partition by kind order by count(*) desc, natural_key))::int,
    true
from (
    select unnest(['page', 'user']) as kind, unnest([rpageid, user_key]) as natural_key
    from new_feed_edits
) n
anti join published using (kind, natural_key)
group by kind, natural_key
