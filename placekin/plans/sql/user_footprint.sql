select user_key, sum(edits)::bigint as edits, home_page, max(km) as max_km,
    sum(if(km >= 500, edits, 0)) / sum(edits) as far_share
from (
    select *, first_value(page) over (partition by user_key order by edits desc, page) as home_page
    from weighted_cells
    join located_pages using (page)
) c
join page_distances d on d.page = c.page and d.neighbor = c.home_page
group by user_key, home_page
