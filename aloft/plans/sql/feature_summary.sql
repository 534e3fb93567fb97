WITH examples AS (
  SELECT flight_id,
         CAST(CASE WHEN coalesce(dep_time, 0) > 99 THEN (coalesce(dep_time, 0) // 100) * 60 + coalesce(dep_time, 0) % 100 ELSE coalesce(dep_time, 0) END AS DOUBLE) AS dep_time,
         CAST(CASE WHEN coalesce(crs_dep_time, 0) > 99 THEN (coalesce(crs_dep_time, 0) // 100) * 60 + coalesce(crs_dep_time, 0) % 100 ELSE coalesce(crs_dep_time, 0) END AS DOUBLE) AS crs_dep_time,
         CAST(CASE WHEN coalesce(crs_arr_time, 0) > 99 THEN (coalesce(crs_arr_time, 0) // 100) * 60 + coalesce(crs_arr_time, 0) % 100 ELSE coalesce(crs_arr_time, 0) END AS DOUBLE) AS crs_arr_time,
         CAST(coalesce(crs_elapsed_time, 0) AS DOUBLE) AS crs_elapsed_time,
         CAST(coalesce(dep_delay, 0) AS DOUBLE) AS dep_delay,
         CAST(coalesce(distance, 0) AS DOUBLE) AS distance,
         CAST(coalesce(taxi_out, 0) AS DOUBLE) AS taxi_out,
         coalesce(arr_delay, 0.0) AS arr_delay,
         CAST(concat('0x', substr(md5(concat('split:11:', CAST(flight_id AS VARCHAR))), 1, 8)) AS BIGINT) AS h_split,
         CAST(concat('0x', substr(md5(concat('fold:11:', CAST(flight_id AS VARCHAR))), 1, 8)) AS BIGINT) AS h_fold
  FROM flight_records
  WHERE coalesce(cancelled, 0) = 0
)
SELECT 'dep_time' AS "column", count(*) AS n, avg(dep_time) AS mean, stddev_pop(dep_time) AS stddev_pop, min(dep_time) AS min, max(dep_time) AS max, count(*) FILTER (WHERE dep_time = 0) AS zeros FROM examples
UNION ALL
SELECT 'crs_dep_time' AS "column", count(*) AS n, avg(crs_dep_time) AS mean, stddev_pop(crs_dep_time) AS stddev_pop, min(crs_dep_time) AS min, max(crs_dep_time) AS max, count(*) FILTER (WHERE crs_dep_time = 0) AS zeros FROM examples
UNION ALL
SELECT 'crs_arr_time' AS "column", count(*) AS n, avg(crs_arr_time) AS mean, stddev_pop(crs_arr_time) AS stddev_pop, min(crs_arr_time) AS min, max(crs_arr_time) AS max, count(*) FILTER (WHERE crs_arr_time = 0) AS zeros FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS "column", count(*) AS n, avg(crs_elapsed_time) AS mean, stddev_pop(crs_elapsed_time) AS stddev_pop, min(crs_elapsed_time) AS min, max(crs_elapsed_time) AS max, count(*) FILTER (WHERE crs_elapsed_time = 0) AS zeros FROM examples
UNION ALL
SELECT 'dep_delay' AS "column", count(*) AS n, avg(dep_delay) AS mean, stddev_pop(dep_delay) AS stddev_pop, min(dep_delay) AS min, max(dep_delay) AS max, count(*) FILTER (WHERE dep_delay = 0) AS zeros FROM examples
UNION ALL
SELECT 'distance' AS "column", count(*) AS n, avg(distance) AS mean, stddev_pop(distance) AS stddev_pop, min(distance) AS min, max(distance) AS max, count(*) FILTER (WHERE distance = 0) AS zeros FROM examples
UNION ALL
SELECT 'taxi_out' AS "column", count(*) AS n, avg(taxi_out) AS mean, stddev_pop(taxi_out) AS stddev_pop, min(taxi_out) AS min, max(taxi_out) AS max, count(*) FILTER (WHERE taxi_out = 0) AS zeros FROM examples
UNION ALL
SELECT 'arr_delay' AS "column", count(*) AS n, avg(arr_delay) AS mean, stddev_pop(arr_delay) AS stddev_pop, min(arr_delay) AS min, max(arr_delay) AS max, count(*) FILTER (WHERE arr_delay = 0) AS zeros FROM examples
