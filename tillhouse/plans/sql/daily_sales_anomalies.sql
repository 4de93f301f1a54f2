WITH days AS (
    SELECT location_id, business_date, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales
    FROM stored_orders GROUP BY ALL
)
SELECT *, coalesce(z_score > 3 OR z_score < -3, false) AS is_unusual
FROM (SELECT d.location_id, d.business_date, d.sales, count(p.sales)::INT AS peer_days,
             avg(p.sales) AS expected,
             CASE WHEN count(p.sales) >= 4 AND count(DISTINCT p.sales) > 1
                  THEN (d.sales - avg(p.sales)) / stddev_samp(p.sales) END AS z_score
      FROM (SELECT *, business_date - unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS peer_date
            FROM days) d
      LEFT JOIN days p ON p.location_id = d.location_id AND p.business_date = d.peer_date
      GROUP BY d.location_id, d.business_date, d.sales)
