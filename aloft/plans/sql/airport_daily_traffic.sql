WITH ev AS (
  SELECT upper(trim(origin)) AS airport, make_date(year, month, day_of_month) AS flight_date,
         CASE WHEN coalesce(cancelled, 0) <> 1 THEN 1 ELSE 0 END AS dep,
         CASE WHEN coalesce(cancelled, 0) = 1 THEN 1 ELSE 0 END AS cdep,
         0 AS arr
  FROM flight_records
  UNION ALL
  SELECT upper(trim(dest)), make_date(year, month, day_of_month), 0, 0,
         CASE WHEN coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 THEN 1 ELSE 0 END
  FROM flight_records
)
SELECT airport, flight_date, sum(dep)::BIGINT AS departures, sum(cdep)::BIGINT AS cancelled_departures,
       sum(arr)::BIGINT AS arrivals
FROM ev
GROUP BY 1, 2
