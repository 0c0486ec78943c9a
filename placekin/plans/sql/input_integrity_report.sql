with articles as (
    select *,
        exists (select 1 from revisions where rpageid = id) as edited,
        lat is null or lng is null or isnan(lat) or isnan(lng) as missing
    from coords
)
select 'revision_without_page' as check_name, count(*) as violations
from revisions where rpageid is null
union all
select 'revision_without_user', count(*) from revisions where concat(runm, ruid, ruip) = ''
union all
select 'repeated_revision', count(*) - count(distinct rid) from revisions
union all
select 'article_without_revision', count(distinct id) from articles where not edited
union all
select 'repeated_article', count(*) - count(distinct id) from articles
union all
select 'missing_coordinate', count(*) from articles where missing
union all
select 'coordinate_out_of_range', count(*)
from articles where not missing and (abs(lat) > 90 or abs(lng) > 180)
union all
select 'unpackable_page', greatest(count(distinct id) - 8388607, 0) from articles where edited
