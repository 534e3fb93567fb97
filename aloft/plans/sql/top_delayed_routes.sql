WITH routes AS (
  SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
         count(*) AS arrived, avg(arr_delay) AS avg_arr_delay
  FROM flight_records
  WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arr_delay IS NOT NULL
  GROUP BY 1, 2
  HAVING count(*) >= 30
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, origin, dest) AS INTEGER) AS rank, *
  FROM routes
)
SELECT rank, origin, dest, arrived, avg_arr_delay FROM ranked WHERE rank <= 20
