with bells as (
    select *
    from (values (128), (2048)) c(centre)
    cross join (values (700000), (7000000)) d(divisor)
), weights as (
    select centre, divisor, page, user_key,
        ln(1 + edits) / df * exp(-pow(df - centre, 2) / divisor) as w,
        sqrt(sum(w * w) over (partition by centre, divisor, page)) as norm
    from weighted_cells
    cross join bells
), lists as (
    select centre, divisor, a.page, b.page as neighbor, row_number() over (
        partition by centre, divisor, a.page
        order by round(sum(a.w * b.w) / b.norm, 12) desc, b.page) as new_rank
    from weights a
    join weights b using (centre, divisor, user_key)
    where a.page != b.page and least(a.w, b.w) > pow(2, -150)
    group by centre, divisor, a.page, b.page, b.norm
    qualify new_rank <= 20
)
select centre, divisor, count(new_rank) as list_rows, count(rank) as same_pairs,
    count(*) filter (where rank = 1 and new_rank = 1) as same_best
from bells
left join lists using (centre, divisor)
left join similar_pages using (page, neighbor)
group by centre, divisor
