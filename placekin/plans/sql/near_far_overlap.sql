select page,
    count(*) filter (where variant = 'near')::int as near_count,
    count(*) filter (where variant = 'far')::int as far_count,
    (count(neighbor) - count(distinct neighbor))::int as shared,
    max(score) filter (where variant = 'far' and rank = 1)
        / max(score) filter (where variant = 'near' and rank = 1) as best_ratio
from build_page_table
left join both_lists using (page)
group by page
