SELECT kitchen_event_id, station_name, fired_at, bumped_at,
       TRY_CAST(date_diff('second', fired_at, bumped_at) AS INTEGER) AS duration_seconds,
       location_id, business_date
FROM ticket_rows SEMI JOIN order_days USING (location_id, business_date)
WHERE kitchen_event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kitchen_event_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
