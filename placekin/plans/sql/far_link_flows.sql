select a.cell_y as from_y, a.cell_x as from_x, b.cell_y as to_y, b.cell_x as to_x,
    count(*) as links, count(*) filter (where rank = 1) as first_links, avg(score) as mean_score
from similar_far_pages l
join gridded_pages a on a.page = l.page
join gridded_pages b on b.page = l.neighbor
group by all
