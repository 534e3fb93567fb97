WITH legs AS (
    SELECT upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS flight_date,
           crs_dep_time, flight_id, coalesce(dep_delay >= 15, false) AS late
    FROM flight_records
    WHERE coalesce(cancelled, 0) <> 1
      AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
), segments AS (
    SELECT *, sum(CASE WHEN late THEN 0 ELSE 1 END) OVER (
               PARTITION BY tail, flight_date ORDER BY crs_dep_time, flight_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
    FROM legs
), runs AS (
    SELECT tail, flight_date, segment, count(*) AS legs, count(*) FILTER (WHERE late) AS late_legs
    FROM segments
    GROUP BY tail, flight_date, segment
)
SELECT tail, flight_date, sum(legs)::BIGINT AS legs, sum(late_legs)::BIGINT AS late_legs,
       max(late_legs)::BIGINT AS longest_late_run
FROM runs
GROUP BY tail, flight_date
