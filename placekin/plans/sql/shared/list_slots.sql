-- Every variant, page from 0 on and rank, with zeros where the list has no entry.
select variant, page, rank,
    coalesce(neighbor, 0) as neighbor, coalesce(code, 0)::smallint as code,
    coalesce(packed, 0) as packed
from (select page from dense_page_ids union all select 0)
cross join (select unnest(['near', 'far']) as variant)
cross join (select unnest(range(1, 21)) as rank)
left join log_codes using (variant, page, rank)
