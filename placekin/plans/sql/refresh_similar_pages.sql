with weights as (
    select dense_id as page, user_key, ln(1 + edits) / df * exp(-pow(df - 2048, 2) / 7e6) as w,
        sqrt(sum(w * w) over (partition by rpageid)) as norm
    from (select *, count(*) over (partition by user_key) as df from merge_edit_counts)
    join extend_dense_ids on kind = 'page' and natural_key = rpageid
), scores as (
    select a.page, b.page as neighbor, sum(a.w * b.w) / b.norm as score
    from weights a
    join weights b using (user_key)
    where a.page != b.page and least(a.w, b.w) > pow(2, -150)
    group by a.page, b.page, b.norm
)
select page,
    row_number() over (partition by page order by round(score, 12) desc, neighbor)::int as rank,
    neighbor, score, previous_rank
from scores
left join (select page, neighbor, rank as previous_rank from similar_pages) using (page, neighbor)
qualify rank <= 20
