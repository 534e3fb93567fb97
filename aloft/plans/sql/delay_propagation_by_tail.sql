WITH legs AS (
  SELECT flight_id, upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS d, crs_dep_time,
         (dep_time // 100) * 60 + dep_time % 100 AS dep_min,
         (arr_time // 100) * 60 + arr_time % 100 AS arr_min,
         arr_delay, dep_delay
  FROM flight_records
  WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL
    AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
), pairs AS (
  SELECT arr_min, arr_delay,
         lead(flight_id) OVER w AS next_flight_id,
         lead(dep_min) OVER w AS next_dep,
         lead(dep_delay) OVER w AS next_dep_delay
  FROM legs
  WINDOW w AS (PARTITION BY tail, d ORDER BY crs_dep_time, flight_id)
)
SELECT CAST(floor(arr_delay / 15) * 15 AS BIGINT) AS arr_delay_bin,
       count(*) AS pairs,
       avg(next_dep_delay) AS avg_next_dep_delay,
       avg(CASE WHEN next_dep_delay IS NOT NULL THEN CAST(next_dep_delay >= 15 AS DOUBLE) END) AS late_next_share,
       avg(next_dep - arr_min) AS avg_ground_minutes
FROM pairs
WHERE next_flight_id IS NOT NULL
GROUP BY 1
