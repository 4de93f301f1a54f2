WITH covered AS (
    SELECT location_id, hour_start, date_diff('second', greatest(clock_in, hour_start),
               least(clock_out, hour_start + INTERVAL 1 HOUR)) AS seconds
    FROM (SELECT *, unnest(range(date_trunc('hour', clock_in), clock_out, INTERVAL 1 HOUR))
                    AS hour_start
          FROM stored_shifts
          WHERE clock_out > clock_in AND clock_out <= clock_in + INTERVAL 24 HOUR)
)
SELECT location_id, hour_start, coalesce(sum(seconds), 0)::BIGINT AS staff_seconds,
       count(order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales
FROM (FROM covered UNION ALL BY NAME
      SELECT location_id, date_trunc('hour', opened_at) AS hour_start, order_id, amount
      FROM stored_orders WHERE opened_at IS NOT NULL)
GROUP BY location_id, hour_start
