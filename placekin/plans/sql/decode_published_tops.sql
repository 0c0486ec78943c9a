select variant, l.page, rank, neighbor, code, pow(1.1, -code) as score_estimate,
    a.title, b.title as neighbor_title, b.lat as neighbor_lat, b.lng as neighbor_lng
from log_codes l
join build_page_table a on a.page = l.page
join build_page_table b on b.page = l.neighbor
