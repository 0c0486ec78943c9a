with typed as (
    select field_name, case member_type
        when 'NULL' then null when 'ARRAY' then 'array' when 'BOOLEAN' then 'boolean'
        when 'OBJECT' then 'object' when 'VARCHAR' then 'string' else 'number' end as kind
    from line_members
    where field_name is not null
)
select field_name, count(*) as present, present - count(kind) as null_values,
    (select count(distinct line_id) from line_members) - present as absent,
    coalesce(string_agg(distinct kind, ',' order by kind), '') as json_types
from typed
group by field_name
