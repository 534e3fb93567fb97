SELECT upper(trim(unique_carrier)) AS carrier,
       count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE cancelled IS NULL) AS unknown_status,
       count(*) FILTER (WHERE cancelled = 1 AND upper(trim(cancellation_code)) = 'A') AS code_a,
       count(*) FILTER (WHERE cancelled = 1 AND upper(trim(cancellation_code)) = 'B') AS code_b,
       count(*) FILTER (WHERE cancelled = 1 AND upper(trim(cancellation_code)) = 'C') AS code_c,
       count(*) FILTER (WHERE cancelled = 1 AND upper(trim(cancellation_code)) = 'D') AS code_d,
       count(*) FILTER (WHERE cancelled = 1 AND (cancellation_code IS NULL
                              OR upper(trim(cancellation_code)) NOT IN ('A', 'B', 'C', 'D'))) AS code_other,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS rate
FROM flight_records
GROUP BY 1
