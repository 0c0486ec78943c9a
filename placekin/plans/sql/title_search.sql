select search_id, row_number() over (partition by search_id order by page)::int as rank, page,
    count(*) over (partition by search_id) as matches
from search_tokens
join build_title_index using (token)
group by search_id, page, words
having count(distinct nth) = words
qualify rank <= 10
