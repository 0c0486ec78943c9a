select search_id, row_number() over (partition by search_id order by page)::int as rank, page, title
from search_tokens s
join build_title_index t
    on if(nth = words - 1, starts_with(t.token, s.token), t.token = s.token)
join build_page_table using (page)
group by search_id, page, title, words
having count(distinct nth) = words
qualify rank <= 10
