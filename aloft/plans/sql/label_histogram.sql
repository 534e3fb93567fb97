WITH flown AS (
  SELECT CAST(15 * floor(arr_delay / 15) AS BIGINT) AS bin_start
  FROM flight_records
  WHERE coalesce(cancelled, 0) = 0
)
SELECT bin_start, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM flown
GROUP BY 1
