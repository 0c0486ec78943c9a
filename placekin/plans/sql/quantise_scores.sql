select page, rank, neighbor, bin, edge as quantised
from (
    select page, rank, neighbor,
        least(255, count_if(round(edge, 12) < round(score, 12)))::int as bin
    from similar_pages
    cross join score_percentiles
    group by page, rank, neighbor
)
join score_percentiles using (bin)
