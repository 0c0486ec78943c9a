with members as (
    select rpageid, user_key, users
    from matrix_cells
    join page_marginals using (rpageid)
    where users >= 5
)
select a.rpageid as rpageid_a, b.rpageid as rpageid_b,
    count(*) / (a.users + b.users - count(*)) as jaccard
from members a
join members b using (user_key)
where a.rpageid < b.rpageid
group by a.rpageid, b.rpageid, a.users, b.users
having jaccard >= 0.25
