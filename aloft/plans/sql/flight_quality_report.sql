SELECT 'flight_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE flight_id IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'year' AS "column", count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'month' AS "column", count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'day_of_month' AS "column", count(*) AS rows, count(*) FILTER (WHERE day_of_month IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'day_of_week' AS "column", count(*) AS rows, count(*) FILTER (WHERE day_of_week IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'dep_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE dep_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'crs_dep_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE crs_dep_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'arr_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE arr_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'crs_arr_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE crs_arr_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'unique_carrier' AS "column", count(*) AS rows, count(*) FILTER (WHERE unique_carrier IS NULL) AS nulls, count(*) FILTER (WHERE trim(unique_carrier) = '') AS empty, count(*) FILTER (WHERE trim(unique_carrier) <> '' AND trim(unique_carrier) <> unique_carrier) AS padded, count(*) FILTER (WHERE upper(unique_carrier) <> unique_carrier) AS not_upper
FROM flight_records
UNION ALL
SELECT 'flight_num' AS "column", count(*) AS rows, count(*) FILTER (WHERE flight_num IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'tail_num' AS "column", count(*) AS rows, count(*) FILTER (WHERE tail_num IS NULL) AS nulls, count(*) FILTER (WHERE trim(tail_num) = '') AS empty, count(*) FILTER (WHERE trim(tail_num) <> '' AND trim(tail_num) <> tail_num) AS padded, count(*) FILTER (WHERE upper(tail_num) <> tail_num) AS not_upper
FROM flight_records
UNION ALL
SELECT 'actual_elapsed_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE actual_elapsed_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'crs_elapsed_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE crs_elapsed_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'air_time' AS "column", count(*) AS rows, count(*) FILTER (WHERE air_time IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'arr_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE arr_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'dep_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE dep_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'origin' AS "column", count(*) AS rows, count(*) FILTER (WHERE origin IS NULL) AS nulls, count(*) FILTER (WHERE trim(origin) = '') AS empty, count(*) FILTER (WHERE trim(origin) <> '' AND trim(origin) <> origin) AS padded, count(*) FILTER (WHERE upper(origin) <> origin) AS not_upper
FROM flight_records
UNION ALL
SELECT 'dest' AS "column", count(*) AS rows, count(*) FILTER (WHERE dest IS NULL) AS nulls, count(*) FILTER (WHERE trim(dest) = '') AS empty, count(*) FILTER (WHERE trim(dest) <> '' AND trim(dest) <> dest) AS padded, count(*) FILTER (WHERE upper(dest) <> dest) AS not_upper
FROM flight_records
UNION ALL
SELECT 'distance' AS "column", count(*) AS rows, count(*) FILTER (WHERE distance IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'taxi_in' AS "column", count(*) AS rows, count(*) FILTER (WHERE taxi_in IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'taxi_out' AS "column", count(*) AS rows, count(*) FILTER (WHERE taxi_out IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'cancelled' AS "column", count(*) AS rows, count(*) FILTER (WHERE cancelled IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'cancellation_code' AS "column", count(*) AS rows, count(*) FILTER (WHERE cancellation_code IS NULL) AS nulls, count(*) FILTER (WHERE trim(cancellation_code) = '') AS empty, count(*) FILTER (WHERE trim(cancellation_code) <> '' AND trim(cancellation_code) <> cancellation_code) AS padded, count(*) FILTER (WHERE upper(cancellation_code) <> cancellation_code) AS not_upper
FROM flight_records
UNION ALL
SELECT 'diverted' AS "column", count(*) AS rows, count(*) FILTER (WHERE diverted IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'carrier_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE carrier_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'weather_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE weather_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'nas_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE nas_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'security_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE security_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
UNION ALL
SELECT 'late_aircraft_delay' AS "column", count(*) AS rows, count(*) FILTER (WHERE late_aircraft_delay IS NULL) AS nulls, CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded, CAST(NULL AS BIGINT) AS not_upper
FROM flight_records
