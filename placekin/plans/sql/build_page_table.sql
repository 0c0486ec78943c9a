select page, title,
    if(abs(lat) > 89.999 and not isnan(lat), sign(lat) * 89.999, lat)::float as lat,
    lng::float as lng
from single_coords
join dense_page_ids on rpageid = id
