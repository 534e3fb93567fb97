SELECT upper(trim(unique_carrier)) AS carrier, year, month,
       count(*) AS scheduled,
       count(*) FILTER (WHERE coalesce(cancelled, 0) = 1) AS cancelled,
       count(*) FILTER (WHERE coalesce(diverted, 0) = 1 AND coalesce(cancelled, 0) <> 1) AS diverted,
       count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL) AS arrived,
       count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL
                          AND arr_delay < 15) AS on_time,
       CASE WHEN count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL
                                     AND arr_delay < 15))::DOUBLE
                 / count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL)
       END AS on_time_share
FROM flight_records
GROUP BY 1, 2, 3
