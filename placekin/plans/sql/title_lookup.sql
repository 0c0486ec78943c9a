select search_id, page, lat, lng, users
from title_searches
join build_page_table on title = typed_text
join dense_page_ids using (page)
join page_marginals using (rpageid)
