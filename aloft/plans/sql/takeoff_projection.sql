SELECT flight_id, dep_time, crs_dep_time, crs_arr_time, flight_num, crs_elapsed_time, arr_delay, dep_delay, distance, taxi_out
FROM flight_records WHERE coalesce(cancelled, 0) = 0
