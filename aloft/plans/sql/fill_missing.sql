SELECT flight_id,
       coalesce(year, 0) AS year,
       coalesce(month, 0) AS month,
       coalesce(day_of_month, 0) AS day_of_month,
       coalesce(day_of_week, 0) AS day_of_week,
       coalesce(dep_time, 0) AS dep_time,
       coalesce(crs_dep_time, 0) AS crs_dep_time,
       coalesce(arr_time, 0) AS arr_time,
       coalesce(crs_arr_time, 0) AS crs_arr_time,
       coalesce(unique_carrier, '0') AS unique_carrier,
       coalesce(flight_num, 0) AS flight_num,
       coalesce(tail_num, '0') AS tail_num,
       coalesce(actual_elapsed_time, 0) AS actual_elapsed_time,
       coalesce(crs_elapsed_time, 0) AS crs_elapsed_time,
       coalesce(air_time, 0) AS air_time,
       coalesce(arr_delay, 0.0) AS arr_delay,
       coalesce(dep_delay, 0) AS dep_delay,
       coalesce(origin, '0') AS origin,
       coalesce(dest, '0') AS dest,
       coalesce(distance, 0) AS distance,
       coalesce(taxi_in, 0) AS taxi_in,
       coalesce(taxi_out, 0) AS taxi_out,
       coalesce(cancelled, 0) AS cancelled,
       coalesce(cancellation_code, '0') AS cancellation_code,
       coalesce(diverted, 0) AS diverted,
       coalesce(carrier_delay, 0) AS carrier_delay,
       coalesce(weather_delay, 0) AS weather_delay,
       coalesce(nas_delay, 0) AS nas_delay,
       coalesce(security_delay, 0) AS security_delay,
       coalesce(late_aircraft_delay, 0) AS late_aircraft_delay
FROM flight_records
