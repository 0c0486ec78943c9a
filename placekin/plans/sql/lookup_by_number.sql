select 'page' as kind, page as dense_id, rpageid as natural_key, edits,
    (select count(*) from build_edit_counts c where c.page = d.page) as partners, title, lat, lng
from dense_page_ids d join build_page_table using (page)
union all
select 'user', user_id, user_key, edits,
    (select count(*) from build_edit_counts c where c.user_id = d.user_id), null, null, null
from dense_user_ids d
union all
select unnest(['page', 'user']), 0, null, 0, 0, null, null, null
