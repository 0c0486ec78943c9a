select * exclude (user_key)
from geotagged_edits
