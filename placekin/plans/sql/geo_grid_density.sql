select cell_y::int as cell_y, cell_x::int as cell_x, count(page) as page_count,
    coalesce(sum(edits), 0)::bigint as edits, min(page) as top_page
from range(36) north(cell_y)
cross join range(72) east(cell_x)
left join gridded_pages using (cell_y, cell_x)
left join dense_page_ids using (page)
group by all
