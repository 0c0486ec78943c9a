select row_number() over (order by users desc) - 1 as pos, 1 / users as inverse_users
from page_marginals
