WITH daily AS (
  SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
         make_date(year, month, day_of_month) AS flight_date,
         count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
                          AND arr_delay IS NOT NULL) AS arrivals,
         count(*) FILTER (WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
                          AND arr_delay < 15) AS on_time
  FROM flight_records
  WHERE make_date(year, month, day_of_month) IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT origin, dest, flight_date, arrivals, on_time,
       CAST(sum(arrivals) OVER w AS BIGINT) AS arrivals_window,
       CAST(sum(on_time) OVER w AS BIGINT) AS on_time_window,
       CASE WHEN sum(arrivals) OVER w > 0
            THEN CAST(sum(on_time) OVER w AS DOUBLE) / sum(arrivals) OVER w END AS on_time_share_window
FROM daily
WINDOW w AS (PARTITION BY origin, dest ORDER BY flight_date
             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
