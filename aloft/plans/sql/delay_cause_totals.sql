SELECT upper(trim(unique_carrier)) AS carrier, year,
       count(*) FILTER (WHERE arr_delay >= 15) AS late_flights,
       coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
       coalesce(sum(nas_delay), 0)::BIGINT AS nas_minutes,
       coalesce(sum(security_delay), 0)::BIGINT AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes
FROM flight_records
WHERE coalesce(cancelled, 0) <> 1
GROUP BY 1, 2
