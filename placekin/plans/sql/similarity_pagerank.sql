-- Visits are proportional to the sum of all damped walks; 0.85^200 is below 1e-14.
with recursive shares as materialized (
    select page, neighbor, score / sum(score) over (partition by page) as share from similar_pages
), walks(steps, page, visits) as (
    select 0, page, 1::double from build_page_table
    union all
    select steps + 1, neighbor, 0.85 * sum(visits * share)
    from walks
    join shares using (page)
    where steps < 200
    group by steps, neighbor
)
select page, sum(visits) / sum(sum(visits)) over () as centrality
from walks
group by page
