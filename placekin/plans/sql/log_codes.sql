select variant, page, rank, if(code = 0, 0, listed) as neighbor, code,
    neighbor * 256 + code as packed
from (
    select variant, page, rank, neighbor as listed, -ln(score) / ln(1.1) as steps,
        if(steps >= 256, 0, greatest(1, floor(steps)))::smallint as code
    from both_lists
)
