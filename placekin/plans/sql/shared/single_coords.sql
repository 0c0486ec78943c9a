select *
from coords
qualify row_number() over (
    partition by id order by title nulls last, lat nulls last, lng nulls last) = 1
