SELECT flight_id, CAST(CASE WHEN dep_time > 99 THEN (dep_time // 100) * 60 + dep_time % 100 ELSE dep_time END AS INTEGER) AS dep_time, CAST(CASE WHEN crs_dep_time > 99 THEN (crs_dep_time // 100) * 60 + crs_dep_time % 100 ELSE crs_dep_time END AS INTEGER) AS crs_dep_time, CAST(CASE WHEN arr_time > 99 THEN (arr_time // 100) * 60 + arr_time % 100 ELSE arr_time END AS INTEGER) AS arr_time, CAST(CASE WHEN crs_arr_time > 99 THEN (crs_arr_time // 100) * 60 + crs_arr_time % 100 ELSE crs_arr_time END AS INTEGER) AS crs_arr_time FROM flight_records
