SELECT flight_id, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time, flight_num, actual_elapsed_time, crs_elapsed_time, air_time, arr_delay, dep_delay, distance, taxi_in, taxi_out, cancelled, diverted, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM flight_records
