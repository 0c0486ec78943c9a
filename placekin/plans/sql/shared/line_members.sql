-- The last value of each top-level name, as JSON; one row of nulls for an empty object.
select line_id, field_name, member, json_type(member) as member_type
from (
    select line_id, unnest(names) as field_name, unnest(members) as member,
        unnest(range(greatest(len(names), 1))) as nth
    from (
        select line_id, json_keys(document) as names, json_extract(document, '$.*') as members
        from (select line_id, try_cast(json_line as json) as document from revision_lines)
        where json_type(document) = 'OBJECT'
            -- DuckDB also accepts trailing commas, NaN and Infinity.
            and not regexp_matches(
                regexp_replace(document, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
    )
)
qualify row_number() over (partition by line_id, field_name order by nth desc) = 1
