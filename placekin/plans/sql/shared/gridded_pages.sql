select page, floor(lat / 5)::int + 18 as cell_y, ((floor(lng / 5) % 72)::int + 108) % 72 as cell_x
from located_pages
