WITH legs AS (
  SELECT flight_id, upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS d, crs_dep_time,
         (dep_time // 100) * 60 + dep_time % 100 AS dep_min,
         (arr_time // 100) * 60 + arr_time % 100 AS arr_min,
         upper(trim(origin)) AS origin, upper(trim(dest)) AS dest, arr_delay, dep_delay
  FROM flight_records
  WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL
    AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
), pairs AS (
  SELECT dest, arr_min, arr_delay,
         lead(flight_id) OVER w AS next_flight_id,
         lead(origin) OVER w AS next_origin,
         lead(dep_min) OVER w AS next_dep,
         lead(dep_delay) OVER w AS next_dep_delay
  FROM legs
  WINDOW w AS (PARTITION BY tail, d ORDER BY crs_dep_time, flight_id)
)
SELECT dest AS station,
       count(*) AS pairs,
       count(*) FILTER (WHERE arr_delay - next_dep_delay > 0) AS recovered_pairs,
       avg(arr_delay - next_dep_delay) AS avg_recovered_minutes,
       avg(next_dep - arr_min) AS avg_ground_minutes
FROM pairs
WHERE next_flight_id IS NOT NULL AND dest = next_origin
  AND arr_delay IS NOT NULL AND next_dep_delay IS NOT NULL
GROUP BY 1
