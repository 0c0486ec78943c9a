with templates as (
    select rid, unnest(bodies) as body, unnest(range(len(bodies))) as nth
    from (
        select distinct rid, regexp_extract_all(
            regexp_replace(rtext, '(?s)<!--.*?-->', '', 'g'), '\{\{([^{}]*)\}\}', 1) as bodies
        from article_texts
        where rpagens = '0'
    )
), notations as (
    select rid, nth,
        [regexp_replace(f, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            for f in split(body, '|')] as fields,
        array_to_string([f for f in fields[2:] if regexp_full_match(f, '[^:=]+')], '|') as notation
    from templates
    where regexp_full_match(fields[1], '[cC][oO][oO][rR][dD]')
), axes as (
    select rid, nth, unnest([90, 180]) as bound, unnest(case
        when regexp_full_match(notation, '-?\d+(\.\d+)?\|-?\d+(\.\d+)?')
        then split(notation, '|')
        when regexp_full_match(notation, '(\d+(\.\d+)?\|){1,3}[NS]\|(\d+(\.\d+)?\|){1,3}[EW]')
        then regexp_extract_all(notation, '[^A-Z]+[A-Z]')
        end) as axis
    from notations
), angles as (
    select *, regexp_extract_all(axis, '[-\d.]+')::double[] || [0, 0] as part,
        (part[1] + part[2] / 60 + part[3] / 3600) * if(axis[-1] in ('S', 'W'), -1, 1) as angle
    from axes
    where axis is not null
), places as (
    select rid, nth, min_by(angle, bound) as lat, max_by(angle, bound) as lng
    from angles
    group by rid, nth
    having bool_and(part[2] < 60 and part[3] < 60 and abs(angle) <= bound)
    qualify row_number() over (partition by rid order by nth) = 1
)
select rid, rpageid as id, rtitle as title, lat, lng
from article_texts
join places using (rid)
