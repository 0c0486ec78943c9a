select bin::int as bin, if(bin = 0, 0, edges[bin + 1]) as edge,
    if(bin = 0, 255, least(255, greatest(1, floor(-ln(edge) / ln(1.1)))))::smallint as edge_code
from (
    select quantile_cont(score, [b / 256 for b in range(256)]) as edges
    from similar_pages
    having count(*) > 0
)
cross join range(256) bins(bin)
