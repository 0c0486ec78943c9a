with earlier_edits as (
    select * from geotagged_edits where rtime < '2024-02-01'
), earlier_ids as (
    select rpageid, row_number() over (order by count(*) desc, rpageid)::int as earlier_page
    from earlier_edits
    group by rpageid
), weights as (
    select *, ln(1 + c) / df * exp(-pow(df - 2048, 2) / 7e6) as w,
        sqrt(sum(w * w) over (partition by rpageid)) as norm
    from (
        select rpageid, user_key, count(*) as c, count(*) over (partition by user_key) as df
        from earlier_edits
        group by rpageid, user_key
    )
    join earlier_ids using (rpageid)
), earlier_lists as (
    select a.rpageid, b.rpageid as other, true as was_listed
    from weights a
    join weights b using (user_key)
    where a.rpageid != b.rpageid and least(a.w, b.w) > pow(2, -150)
    group by a.rpageid, b.rpageid, b.earlier_page, b.norm
    qualify row_number() over (partition by a.rpageid
        order by round(sum(a.w * b.w) / b.norm, 12) desc, b.earlier_page) <= 20
), current_lists as (
    select a.rpageid, b.rpageid as other, true as is_listed
    from similar_pages s
    join dense_page_ids a on a.page = s.page
    join dense_page_ids b on b.page = s.neighbor
)
select rpageid, page, earlier_page,
    count(*) filter (where is_listed and was_listed)::int as kept,
    count(is_listed)::int - kept as added,
    count(was_listed)::int - kept as dropped
from dense_page_ids
left join earlier_ids using (rpageid)
left join (
    select * from current_lists full join earlier_lists using (rpageid, other)
) using (rpageid)
group by rpageid, page, earlier_page
