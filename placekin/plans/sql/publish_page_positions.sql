select page::bigint - 1 as pos, title, lat, lng
from build_page_table
