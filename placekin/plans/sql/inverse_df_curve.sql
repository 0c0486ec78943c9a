select row_number() over (order by df desc) - 1 as pos,
    (select count(*) from page_marginals) / df as inverse_df
from user_marginals
