WITH changes AS (
  SELECT DISTINCT update_id, flight_id, received_at, lower(trim(change_kind)) AS kind, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time, unique_carrier, flight_num, tail_num, actual_elapsed_time, crs_elapsed_time, air_time, arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out, cancelled, cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM flight_updates
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY flight_id) AS changes
  FROM changes
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT flight_id, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time, unique_carrier, flight_num, tail_num, actual_elapsed_time, crs_elapsed_time, air_time, arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out, cancelled, cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM flight_records
WHERE flight_id NOT IN (SELECT flight_id FROM latest)
UNION ALL
SELECT flight_id, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time, unique_carrier, flight_num, tail_num, actual_elapsed_time, crs_elapsed_time, air_time, arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out, cancelled, cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM latest WHERE kind = 'upsert'
