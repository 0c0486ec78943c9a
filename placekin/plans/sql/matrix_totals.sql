select coalesce(sum(edits), 0)::bigint as total_edits,
    count(distinct rpageid) as total_pages,
    count(distinct user_key) as total_users,
    total_pages + 1 as matrix_rows,
    total_users + 1 as matrix_columns,
    count(*) as raw_cells,
    count(*) filter (where kept) as kept_cells,
    coalesce(sum(kept_by_user - 1) filter (where kept), 0)::bigint as pair_terms
from (select *, count_if(kept) over (partition by user_key) as kept_by_user from weighted_cells)
