select * exclude (variant)
from packed_rows
where variant = 'far'
