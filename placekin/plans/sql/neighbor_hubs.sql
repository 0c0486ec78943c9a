select v.variant, p.page, count(rank) as listed, count(*) filter (where rank = 1) as listed_first,
    avg(rank) as mean_rank
from build_page_table p
cross join (select unnest(['near', 'far']) as variant) v
left join both_lists l on l.neighbor = p.page and l.variant = v.variant
group by all
