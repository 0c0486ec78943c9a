select ab.page as page_a, ba.page as page_b, ab.rank as rank_ab, ba.rank as rank_ba,
    a.title as title_a, b.title as title_b, km
from similar_far_pages ab
join similar_far_pages ba on ba.page = ab.neighbor and ba.neighbor = ab.page
join build_page_table a on a.page = ab.page
join build_page_table b on b.page = ba.page
left join page_distances d on d.page = ab.page and d.neighbor = ba.page
where ab.page < ba.page
