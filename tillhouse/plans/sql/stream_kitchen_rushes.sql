WITH moments AS (
    SELECT location_id, station_name, fired_at, count(DISTINCT kitchen_event_id) AS tickets,
           fired_at - lag(fired_at) OVER (PARTITION BY location_id, station_name ORDER BY fired_at)
               AS pause
    FROM ticket_rows
    WHERE kitchen_event_id IS NOT NULL AND station_name IS NOT NULL AND fired_at IS NOT NULL
    GROUP BY location_id, station_name, fired_at
)
SELECT location_id, station_name, min(fired_at) AS first_fired, max(fired_at) AS last_fired,
       sum(tickets)::BIGINT AS tickets
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
                    OVER (PARTITION BY location_id, station_name ORDER BY fired_at) AS burst
      FROM moments)
GROUP BY location_id, station_name, burst
HAVING sum(tickets) >= 2
