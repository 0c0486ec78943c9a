select prefix, row_number() over (partition by prefix order by page)::int as rank, page,
    count(*) over (partition by prefix) as matches
from (
    select distinct page, left(token, unnest(range(1, length(token) + 1))) as prefix
    from build_title_index
)
qualify rank <= 10
