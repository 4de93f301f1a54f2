SELECT location_id, opened_at::DATE AS opened_date,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
FROM order_rows WHERE opened_at IS NOT NULL GROUP BY ALL
