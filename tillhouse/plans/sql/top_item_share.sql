SELECT scope, item_rank, item_name, times_ordered,
       round(100 * times_ordered / sum(times_ordered) OVER (PARTITION BY scope))::INT
           AS share_percent
FROM scope_favorites
