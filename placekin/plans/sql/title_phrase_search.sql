select search_id, row_number() over (partition by search_id order by page)::int as rank, page,
    min(begins)::int as pos
from (
    select search_id, page, pos - nth as begins
    from search_tokens
    join build_title_index using (token)
    group by search_id, page, begins, words
    having count(*) = words
)
group by search_id, page
qualify rank <= 10
