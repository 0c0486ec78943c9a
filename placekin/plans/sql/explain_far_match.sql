select page,
    row_number() over (partition by page order by round(share, 9) desc, user_key)::int as place,
    neighbor, user_key, share, count(*) over (partition by page) as shared_users
from (
    select l.page, neighbor, a.user_key,
        a.weight * b.weight / sum(a.weight * b.weight) over (partition by l.page) as share
    from similar_far_pages l
    join weighted_cells a on a.page = l.page
    join weighted_cells b on b.page = l.neighbor and b.user_key = a.user_key
    where rank = 1 and a.kept and b.kept
)
qualify place <= 3
