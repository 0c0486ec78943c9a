select page, neighbor from similar_pages
intersect
select neighbor, page from similar_pages
