WITH delivered AS (
    SELECT table_name, location_id, business_date, min(arrived_at) AS arrived FROM (
        SELECT 'order_details' AS table_name, location_id, business_date, arrived_at
        FROM order_details
        UNION ALL SELECT 'payment_details', location_id, business_date, arrived_at
        FROM payment_details
        UNION ALL SELECT 'item_selections', location_id, business_date, arrived_at
        FROM item_selections)
    GROUP BY ALL
), expected AS (
    SELECT *, unnest(['order_details', 'payment_details', 'item_selections']) AS table_name
    FROM (SELECT location_id, unnest(generate_series(min(business_date), max(business_date),
                                                     INTERVAL 1 DAY))::DATE AS business_date
          FROM delivered GROUP BY location_id)
), problems AS (
    SELECT location_id, table_name, business_date, if(arrived IS NULL, 'missing', 'late') AS problem
    FROM expected LEFT JOIN delivered USING (table_name, location_id, business_date)
    WHERE arrived IS NULL OR arrived > business_date + INTERVAL 48 HOUR
)
SELECT location_id, table_name, problem, min(business_date) AS from_date,
       max(business_date) AS to_date, count(*)::INT AS day_count
FROM (SELECT *, business_date - row_number() OVER (
          PARTITION BY location_id, table_name, problem ORDER BY business_date)::INT AS stretch
      FROM problems)
GROUP BY location_id, table_name, problem, stretch
