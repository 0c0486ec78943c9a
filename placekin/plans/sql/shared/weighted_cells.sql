-- A 32-bit float rounds to zero at and below half its smallest subnormal value.
select *,
    ln(1 + edits) / df * exp(-pow(df - 2048, 2) / 7e6) as weight,
    weight > pow(2, -150) as kept
from matrix_cells
join (select rpageid, page from dense_page_ids) using (rpageid)
