SELECT flight_id, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, crs_arr_time, unique_carrier, flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay, origin, dest, distance, taxi_out, cancelled, cancellation_code FROM flight_records
