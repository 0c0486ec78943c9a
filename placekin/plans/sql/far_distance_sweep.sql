with limits as (select unnest([0, 100, 250, 500, 1000, 2500]) as min_km)
select min_km, count(page) as list_rows, count(distinct page) as listed_pages,
    count(*) filter (where rank = 20) as full_pages, avg(score) as mean_score, avg(km) as mean_km
from limits
left join (
    select *, row_number() over (
        partition by min_km, page order by round(score, 12) desc, neighbor) as rank
    from pair_scores
    left join page_distances using (page, neighbor)
    join limits on km is null or km >= min_km
    qualify rank <= 20
) using (min_km)
group by min_km
