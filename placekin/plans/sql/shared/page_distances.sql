select a.page, b.page as neighbor,
    2 * 6373 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))) as km
from located_pages a
cross join located_pages b
