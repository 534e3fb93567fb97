SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
       count(*) AS flights,
       avg(crs_elapsed_time - actual_elapsed_time) AS avg_padding,
       avg(CASE WHEN actual_elapsed_time > crs_elapsed_time THEN 1.0 ELSE 0.0 END) AS overrun_share
FROM flight_records
WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
  AND crs_elapsed_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
GROUP BY 1, 2
