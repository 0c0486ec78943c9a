select 'near' as variant, * from similar_pages
union all
select 'far', * from similar_far_pages
