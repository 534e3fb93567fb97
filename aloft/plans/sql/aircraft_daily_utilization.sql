SELECT upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS flight_date,
       count(*) AS flights,
       sum(coalesce(actual_elapsed_time, 0))::BIGINT AS block_minutes,
       count(DISTINCT upper(trim(origin))) AS origins
FROM flight_records
WHERE coalesce(cancelled, 0) <> 1
  AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
GROUP BY 1, 2
