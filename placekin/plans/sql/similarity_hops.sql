with recursive reached(page, hops, via) using key (page) as (
    select 1, 0, null::int
    union all
    select neighbor, min(hops) + 1, min(page)
    from reached
    join both_lists using (page)
    where neighbor not in (select page from recurring.reached)
    group by neighbor
)
select page, hops, via
from build_page_table
left join reached using (page)
