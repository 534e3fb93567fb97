SELECT request_id, [CAST(CASE WHEN coalesce(dep_time, 0) > 99 THEN (coalesce(dep_time, 0) // 100) * 60 + coalesce(dep_time, 0) % 100 ELSE coalesce(dep_time, 0) END AS DOUBLE), CAST(CASE WHEN coalesce(crs_dep_time, 0) > 99 THEN (coalesce(crs_dep_time, 0) // 100) * 60 + coalesce(crs_dep_time, 0) % 100 ELSE coalesce(crs_dep_time, 0) END AS DOUBLE), CAST(CASE WHEN coalesce(crs_arr_time, 0) > 99 THEN (coalesce(crs_arr_time, 0) // 100) * 60 + coalesce(crs_arr_time, 0) % 100 ELSE coalesce(crs_arr_time, 0) END AS DOUBLE), CAST(coalesce(crs_elapsed_time, 0) AS DOUBLE), CAST(coalesce(dep_delay, 0) AS DOUBLE), CAST(coalesce(distance, 0) AS DOUBLE), CAST(coalesce(taxi_out, 0) AS DOUBLE)] AS features FROM departures
