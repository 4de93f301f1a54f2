WITH tickets AS (
    SELECT * FROM ticket_rows SEMI JOIN order_days USING (location_id, business_date)
    WHERE kitchen_event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kitchen_event_id
                               ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
), numbers AS (
    SELECT DISTINCT location_id, business_date, line_no, @whole(part) AS check_number
    FROM (SELECT *, unnest(string_split(checks, ',')) AS part FROM order_details)
), listed AS (
    SELECT *, (count(*) OVER (PARTITION BY order_id))::INT AS order_checks
    FROM stored_orders JOIN numbers USING (location_id, business_date, line_no)
    WHERE check_number IS NOT NULL
)
SELECT kitchen_event_id, t.location_id, station_name, order_id, dining_option, order_checks,
       date_diff('second', opened_at, bumped_at) AS wait_seconds
FROM tickets t LEFT JOIN listed o ON o.location_id = t.location_id
    AND o.check_number = t.check_number AND abs(date_diff('second', opened_at, fired_at)) <= 43200
QUALIFY row_number() OVER (PARTITION BY kitchen_event_id
                           ORDER BY abs(date_diff('second', opened_at, fired_at)), order_id) = 1
