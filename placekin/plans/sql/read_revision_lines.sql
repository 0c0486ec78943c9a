with fields as (
    select line_id,
        bool_or(field_name in ('rpageid', 'rpagens', 'rtime', 'runm', 'ruid', 'ruip')
            and member_type not in ('VARCHAR', 'NULL')) as wrong_type,
        max(member ->> '$') filter (where field_name = 'rpageid') as rpageid,
        max(member ->> '$') filter (where field_name = 'rpagens') as rpagens,
        max(member ->> '$') filter (where field_name = 'rtime') as rtime,
        max(member ->> '$') filter (where field_name = 'runm') as runm,
        max(member ->> '$') filter (where field_name = 'ruid') as ruid,
        max(member ->> '$') filter (where field_name = 'ruip') as ruip
    from line_members
    group by line_id
), judged as (
    select l.line_id, case
        when f.line_id is null then 'malformed'
        when wrong_type then 'bad_type'
        when coalesce(rpageid, '') = '' then 'no_page'
        when strftime(try_strptime(rtime, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = rtime
            and length(rtime) = 20 then 'ok'
        else 'bad_time' end as status
    from revision_lines l
    left join fields f on f.line_id = l.line_id
)
select j.*, f.* exclude (line_id, wrong_type)
from judged j
left join fields f on f.line_id = j.line_id and status = 'ok'
