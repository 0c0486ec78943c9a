select page, row_number() over (partition by page order by round(km, 6), neighbor)::int as rank,
    neighbor, km
from page_distances
where page != neighbor
qualify rank <= 20
