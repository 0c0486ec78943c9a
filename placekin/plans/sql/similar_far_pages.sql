select page,
    row_number() over (partition by page order by round(score, 12) desc, neighbor)::int as rank,
    neighbor, score
from pair_scores
left join page_distances using (page, neighbor)
where km is null or km >= 500
qualify rank <= 20
