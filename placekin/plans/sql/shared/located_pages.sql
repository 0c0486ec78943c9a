select page, lat::double as lat, lng::double as lng
from build_page_table
where isfinite(lat) and isfinite(lng)
