WITH legs AS (
  SELECT flight_id, upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS d, crs_dep_time,
         (dep_time // 100) * 60 + dep_time % 100 AS dep_min,
         (arr_time // 100) * 60 + arr_time % 100 AS arr_min,
         upper(trim(origin)) AS origin, upper(trim(dest)) AS dest
  FROM flight_records
  WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL
    AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
), nxt AS (
  SELECT flight_id, arr_min, dest,
         lead(flight_id) OVER w AS next_flight_id,
         lead(dep_min) OVER w AS next_dep,
         lead(origin) OVER w AS next_origin
  FROM legs
  WINDOW w AS (PARTITION BY tail, d ORDER BY crs_dep_time, flight_id)
)
SELECT flight_id, next_flight_id, CAST(next_dep - arr_min AS INTEGER) AS ground_minutes,
       dest = next_origin AS same_airport
FROM nxt
WHERE next_flight_id IS NOT NULL
