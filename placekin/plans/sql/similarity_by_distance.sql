select coalesce(
        list_max([b for b in [0, 10, 50, 100, 250, 500, 1000, 2500, 5000, 10000] if b <= km]), -1
    ) as band_km,
    count(*) as pairs, avg(score) as mean_score, max(score) as max_score
from pair_scores
left join page_distances using (page, neighbor)
group by band_km
