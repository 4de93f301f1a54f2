SELECT location_id, period_start, count(*) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
FROM (SELECT location_id, amount,
             time_bucket(INTERVAL 30 MINUTE, opened_at) - to_minutes(unnest([0, 30]))
                 AS period_start
      FROM order_rows WHERE opened_at IS NOT NULL)
GROUP BY location_id, period_start
