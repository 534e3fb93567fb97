WITH c AS (
  SELECT upper(trim(origin)) AS origin, count(*) AS departures
  FROM flight_records WHERE coalesce(cancelled, 0) <> 1 GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY departures DESC, origin) AS INTEGER) AS rank, origin, departures FROM c
)
SELECT rank, origin, departures FROM r WHERE rank <= 10
