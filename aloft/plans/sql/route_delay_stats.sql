SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
       count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       avg(dep_delay) FILTER (WHERE coalesce(cancelled, 0) <> 1) AS avg_dep_delay,
       avg(arr_delay) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1) AS avg_arr_delay,
       max(arr_delay) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1) AS max_arr_delay
FROM flight_records
GROUP BY 1, 2
