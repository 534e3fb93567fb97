SELECT day_of_week,
       CAST(CASE WHEN crs_dep_time // 100 = 24 THEN 0 ELSE crs_dep_time // 100 END AS INTEGER) AS hour,
       count(*) AS flights, avg(arr_delay) AS avg_arr_delay,
       avg(CASE WHEN arr_delay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flight_records
WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL
GROUP BY 1, 2
