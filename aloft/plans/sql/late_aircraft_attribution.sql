WITH legs AS (
    SELECT flight_id, upper(trim(tail_num)) AS tail, make_date(year, month, day_of_month) AS d,
           crs_dep_time, arr_delay, dep_delay, late_aircraft_delay, unique_carrier, year, month
    FROM flight_records
    WHERE coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1
      AND dep_time IS NOT NULL AND arr_time IS NOT NULL
      AND regexp_full_match(upper(trim(tail_num)), 'N[0-9]{1,5}[A-Z]{0,2}')
), pairs AS (
    SELECT *, lag(arr_delay) OVER w AS inbound_arr_delay, lag(flight_id) OVER w AS inbound_id
    FROM legs
    WINDOW w AS (PARTITION BY tail, d ORDER BY crs_dep_time, flight_id)
)
SELECT upper(trim(unique_carrier)) AS carrier, year, month,
       count(*) AS legs,
       count(*) FILTER (WHERE coalesce(inbound_arr_delay >= 15, false)) AS late_inbound_legs,
       coalesce(sum(CASE WHEN coalesce(inbound_arr_delay >= 15, false)
                         THEN greatest(coalesce(dep_delay, 0), 0) ELSE 0 END), 0)::BIGINT
           AS late_inbound_dep_delay_minutes,
       coalesce(sum(coalesce(late_aircraft_delay, 0)), 0)::BIGINT AS reported_late_aircraft_minutes,
       coalesce(sum(CASE WHEN coalesce(inbound_arr_delay >= 15, false)
                         THEN coalesce(late_aircraft_delay, 0) ELSE 0 END), 0)::BIGINT AS reported_on_late_inbound
FROM pairs
WHERE inbound_id IS NOT NULL
GROUP BY 1, 2, 3
