with recursive lowest(page, component) using key (page) as (
    select page, page from build_page_table
    union all
    select m.neighbor, min(changed.component)
    from lowest changed
    join mutual_links m using (page)
    join recurring.lowest known on known.page = m.neighbor and known.component > changed.component
    group by m.neighbor
)
select *, count(*) over (partition by component) as component_size
from lowest
