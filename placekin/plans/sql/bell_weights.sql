select rpageid, user_key, edits, df, weight
from weighted_cells
where kept
