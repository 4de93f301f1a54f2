SELECT scope, customer_rank, customer_id, full_name, email, orders, spend
FROM (SELECT scope, customer_id, count(*) AS orders,
             coalesce(sum(amount), 0)::DECIMAL(22,2) AS spend,
             row_number() OVER (PARTITION BY scope ORDER BY spend DESC, customer_id)::INT
                 AS customer_rank
      FROM scoped_orders WHERE customer_id IS NOT NULL GROUP BY scope, customer_id)
LEFT JOIN (SELECT *, concat(first_name, ' ', last_name) AS full_name FROM scoped_guests)
    USING (scope, customer_id)
WHERE customer_rank <= 5
