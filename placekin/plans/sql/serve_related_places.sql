select search_id, variant, rank, page, code, title, lat, lng
from (
    select search_id, 'match' as variant, rank, page, null::smallint as code from title_autocomplete
    union all
    select search_id, variant, listed.rank, neighbor, code
    from title_autocomplete chosen join log_codes listed using (page)
    where chosen.rank = 1 and code > 0
) join build_page_table using (page)
