select a.page, b.page as neighbor, sum(a.weight * b.weight) * inverse_magnitude as score
from weighted_cells a
join weighted_cells b using (user_key)
join inverse_magnitudes m on m.rpageid = b.rpageid
where a.kept and b.kept and a.page != b.page
group by a.page, b.page, inverse_magnitude
