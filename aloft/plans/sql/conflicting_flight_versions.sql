WITH versions AS (
  SELECT year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time, unique_carrier, flight_num, tail_num, actual_elapsed_time, crs_elapsed_time, air_time, arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out, cancelled, cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, count(*) AS n FROM flight_records GROUP BY ALL
)
SELECT year, month, day_of_month, upper(trim(unique_carrier)) AS carrier, flight_num, upper(trim(origin)) AS origin,
       crs_dep_time, sum(n)::BIGINT AS rows, count(*) AS versions,
       min(arr_delay) AS min_arr_delay, max(arr_delay) AS max_arr_delay
FROM versions
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING count(*) >= 2
