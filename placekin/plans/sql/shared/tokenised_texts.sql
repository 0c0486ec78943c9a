select text, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[a-z0-9\x{80}-\x{10FFFF}]+') as tokens
from (select title as text from coords union select typed_text from title_searches)
