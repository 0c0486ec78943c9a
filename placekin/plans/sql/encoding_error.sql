select encoding, count(*) as scores, count(distinct level)::int as levels,
    avg(abs(decoded - score) / score) as mean_error, max(abs(decoded - score) / score) as max_error
from (
    select 'percentile' as encoding, page, rank, bin as level, quantised as decoded
    from quantise_scores
    union all
    select 'log', page, rank, code, if(code = 0, 0, pow(1.1, -code))
    from log_codes
    where variant = 'near'
)
join similar_pages using (page, rank)
group by encoding
