select unnest(tokens) as token, page, unnest(range(len(tokens)))::int as pos
from build_page_table
join tokenised_texts on text = title
