WITH changes AS (
  SELECT DISTINCT update_id, flight_id, received_at, lower(trim(change_kind)) AS kind FROM flight_updates
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, kind,
       count(DISTINCT update_id) AS changes, count(DISTINCT flight_id) AS flights
FROM changes GROUP BY 1, 2
