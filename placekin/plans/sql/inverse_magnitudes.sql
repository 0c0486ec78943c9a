select rpageid, 1 / sqrt(sum(weight * weight)) as inverse_magnitude
from weighted_cells
group by rpageid
having sum(weight * weight) > 0
