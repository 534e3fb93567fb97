SELECT CASE WHEN a.iata IS NULL THEN '(unknown airport)'
            WHEN a.state IS NULL THEN '(no state)'
            ELSE a.state END AS state_label,
       count(*) AS flights,
       count(*) FILTER (WHERE coalesce(f.cancelled, 0) <> 1) AS departed,
       avg(f.dep_delay) FILTER (WHERE coalesce(f.cancelled, 0) <> 1) AS avg_dep_delay
FROM flight_records f
LEFT JOIN airports a ON upper(trim(f.origin)) = a.iata
GROUP BY 1
