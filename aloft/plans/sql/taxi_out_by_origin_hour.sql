SELECT upper(trim(origin)) AS origin,
       CAST(CASE WHEN crs_dep_time // 100 = 24 THEN 0 ELSE crs_dep_time // 100 END AS INTEGER) AS hour,
       count(*) AS flights, avg(taxi_out) AS avg_taxi_out, CAST(max(taxi_out) AS INTEGER) AS max_taxi_out
FROM flight_records
WHERE coalesce(cancelled, 0) <> 1 AND taxi_out IS NOT NULL
GROUP BY 1, 2
