select page, rank, neighbor, km, km is null or km >= 500 as is_far
from similar_pages
left join page_distances using (page, neighbor)
