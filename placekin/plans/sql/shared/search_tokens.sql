select search_id, unnest(tokens) as token, unnest(range(len(tokens))) as nth, len(tokens) as words
from title_searches
join tokenised_texts on text = typed_text
