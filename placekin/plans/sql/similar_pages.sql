select page,
    row_number() over (partition by page order by round(score, 12) desc, neighbor)::int as rank,
    neighbor, score
from pair_scores
qualify rank <= 20
