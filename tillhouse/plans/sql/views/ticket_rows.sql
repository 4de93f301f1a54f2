SELECT kitchen_event_id, location_id, business_date, line_no, @text(station_name) AS station_name,
       @time(fired_at) AS fired_at, @time(bumped_at) AS bumped_at,
       @whole(check_number) AS check_number
FROM kitchen_timings
