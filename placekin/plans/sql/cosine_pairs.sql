select a.rpageid as rpageid_a, b.rpageid as rpageid_b, score * inverse_magnitude as cosine
from pair_scores s
join dense_page_ids a on a.page = s.page
join dense_page_ids b on b.page = s.neighbor
join inverse_magnitudes m on m.rpageid = a.rpageid
where rpageid_a < rpageid_b and round(cosine, 9) >= 0.5
