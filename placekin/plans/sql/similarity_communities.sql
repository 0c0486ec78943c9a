with recursive labels(steps, page, community) as (
    select 0, page, page from build_page_table
    union all
    select steps + 1, neighbor, community
    from labels
    join (select * from mutual_links union all select page, page from build_page_table) using (page)
    where steps < 10
    group by steps, neighbor, community
    qualify row_number() over (partition by neighbor order by count(*) desc, community) = 1
)
select page, community, count(*) over (partition by community) as community_size
from labels
where steps = 10
