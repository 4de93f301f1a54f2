WITH presets AS (
    SELECT location_id, max(business_date) AS newest_day,
           unnest(['most_recent_day', 'past_day', 'past_week', 'past_quarter', 'past_year',
                   'all_available']) AS preset,
           unnest([0, 1, 7, 90, 365, NULL]) AS reach
    FROM (FROM order_days UNION SELECT location_id, business_date FROM time_entries)
    GROUP BY location_id
)
SELECT p.location_id, preset, newest_day, count(DISTINCT business_date) AS order_days,
       count(line_no) AS orders, coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross_sales,
       coalesce(sum(amount - discount_amount), 0)::DECIMAL(22,2) AS net_sales
FROM presets p LEFT JOIN order_rows o ON o.location_id = p.location_id
    AND business_date >= coalesce(newest_day - reach, DATE '-infinity')
GROUP BY p.location_id, preset, newest_day
