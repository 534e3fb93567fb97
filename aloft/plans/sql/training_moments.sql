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
SELECT 'dep_time' AS a, 'dep_time' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(dep_time) AS mean_b, covar_pop(dep_time, dep_time) AS cov_pop, avg(dep_time * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(dep_time, crs_dep_time) AS cov_pop, avg(dep_time * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(dep_time, crs_arr_time) AS cov_pop, avg(dep_time * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(dep_time, crs_elapsed_time) AS cov_pop, avg(dep_time * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'dep_delay' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(dep_time, dep_delay) AS cov_pop, avg(dep_time * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'distance' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(distance) AS mean_b, covar_pop(dep_time, distance) AS cov_pop, avg(dep_time * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'taxi_out' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(dep_time, taxi_out) AS cov_pop, avg(dep_time * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_time' AS a, 'arr_delay' AS b, count(*) AS n, avg(dep_time) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(dep_time, arr_delay) AS cov_pop, avg(dep_time * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'dep_time' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(dep_time) AS mean_b, covar_pop(crs_dep_time, dep_time) AS cov_pop, avg(crs_dep_time * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(crs_dep_time, crs_dep_time) AS cov_pop, avg(crs_dep_time * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(crs_dep_time, crs_arr_time) AS cov_pop, avg(crs_dep_time * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(crs_dep_time, crs_elapsed_time) AS cov_pop, avg(crs_dep_time * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'dep_delay' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(crs_dep_time, dep_delay) AS cov_pop, avg(crs_dep_time * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'distance' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(distance) AS mean_b, covar_pop(crs_dep_time, distance) AS cov_pop, avg(crs_dep_time * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'taxi_out' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(crs_dep_time, taxi_out) AS cov_pop, avg(crs_dep_time * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_dep_time' AS a, 'arr_delay' AS b, count(*) AS n, avg(crs_dep_time) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(crs_dep_time, arr_delay) AS cov_pop, avg(crs_dep_time * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'dep_time' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(dep_time) AS mean_b, covar_pop(crs_arr_time, dep_time) AS cov_pop, avg(crs_arr_time * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(crs_arr_time, crs_dep_time) AS cov_pop, avg(crs_arr_time * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(crs_arr_time, crs_arr_time) AS cov_pop, avg(crs_arr_time * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(crs_arr_time, crs_elapsed_time) AS cov_pop, avg(crs_arr_time * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'dep_delay' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(crs_arr_time, dep_delay) AS cov_pop, avg(crs_arr_time * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'distance' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(distance) AS mean_b, covar_pop(crs_arr_time, distance) AS cov_pop, avg(crs_arr_time * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'taxi_out' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(crs_arr_time, taxi_out) AS cov_pop, avg(crs_arr_time * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_arr_time' AS a, 'arr_delay' AS b, count(*) AS n, avg(crs_arr_time) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(crs_arr_time, arr_delay) AS cov_pop, avg(crs_arr_time * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'dep_time' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(dep_time) AS mean_b, covar_pop(crs_elapsed_time, dep_time) AS cov_pop, avg(crs_elapsed_time * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(crs_elapsed_time, crs_dep_time) AS cov_pop, avg(crs_elapsed_time * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(crs_elapsed_time, crs_arr_time) AS cov_pop, avg(crs_elapsed_time * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(crs_elapsed_time, crs_elapsed_time) AS cov_pop, avg(crs_elapsed_time * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'dep_delay' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(crs_elapsed_time, dep_delay) AS cov_pop, avg(crs_elapsed_time * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'distance' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(distance) AS mean_b, covar_pop(crs_elapsed_time, distance) AS cov_pop, avg(crs_elapsed_time * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'taxi_out' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(crs_elapsed_time, taxi_out) AS cov_pop, avg(crs_elapsed_time * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'arr_delay' AS b, count(*) AS n, avg(crs_elapsed_time) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(crs_elapsed_time, arr_delay) AS cov_pop, avg(crs_elapsed_time * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'dep_time' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(dep_time) AS mean_b, covar_pop(dep_delay, dep_time) AS cov_pop, avg(dep_delay * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(dep_delay, crs_dep_time) AS cov_pop, avg(dep_delay * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(dep_delay, crs_arr_time) AS cov_pop, avg(dep_delay * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(dep_delay, crs_elapsed_time) AS cov_pop, avg(dep_delay * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'dep_delay' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(dep_delay, dep_delay) AS cov_pop, avg(dep_delay * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'distance' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(distance) AS mean_b, covar_pop(dep_delay, distance) AS cov_pop, avg(dep_delay * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'taxi_out' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(dep_delay, taxi_out) AS cov_pop, avg(dep_delay * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'dep_delay' AS a, 'arr_delay' AS b, count(*) AS n, avg(dep_delay) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(dep_delay, arr_delay) AS cov_pop, avg(dep_delay * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'dep_time' AS b, count(*) AS n, avg(distance) AS mean_a, avg(dep_time) AS mean_b, covar_pop(distance, dep_time) AS cov_pop, avg(distance * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(distance) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(distance, crs_dep_time) AS cov_pop, avg(distance * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(distance) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(distance, crs_arr_time) AS cov_pop, avg(distance * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(distance) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(distance, crs_elapsed_time) AS cov_pop, avg(distance * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'dep_delay' AS b, count(*) AS n, avg(distance) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(distance, dep_delay) AS cov_pop, avg(distance * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'distance' AS b, count(*) AS n, avg(distance) AS mean_a, avg(distance) AS mean_b, covar_pop(distance, distance) AS cov_pop, avg(distance * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'taxi_out' AS b, count(*) AS n, avg(distance) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(distance, taxi_out) AS cov_pop, avg(distance * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'distance' AS a, 'arr_delay' AS b, count(*) AS n, avg(distance) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(distance, arr_delay) AS cov_pop, avg(distance * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'dep_time' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(dep_time) AS mean_b, covar_pop(taxi_out, dep_time) AS cov_pop, avg(taxi_out * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(taxi_out, crs_dep_time) AS cov_pop, avg(taxi_out * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(taxi_out, crs_arr_time) AS cov_pop, avg(taxi_out * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(taxi_out, crs_elapsed_time) AS cov_pop, avg(taxi_out * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'dep_delay' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(taxi_out, dep_delay) AS cov_pop, avg(taxi_out * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'distance' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(distance) AS mean_b, covar_pop(taxi_out, distance) AS cov_pop, avg(taxi_out * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'taxi_out' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(taxi_out, taxi_out) AS cov_pop, avg(taxi_out * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'taxi_out' AS a, 'arr_delay' AS b, count(*) AS n, avg(taxi_out) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(taxi_out, arr_delay) AS cov_pop, avg(taxi_out * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'dep_time' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(dep_time) AS mean_b, covar_pop(arr_delay, dep_time) AS cov_pop, avg(arr_delay * dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'crs_dep_time' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(crs_dep_time) AS mean_b, covar_pop(arr_delay, crs_dep_time) AS cov_pop, avg(arr_delay * crs_dep_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'crs_arr_time' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(crs_arr_time) AS mean_b, covar_pop(arr_delay, crs_arr_time) AS cov_pop, avg(arr_delay * crs_arr_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'crs_elapsed_time' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(crs_elapsed_time) AS mean_b, covar_pop(arr_delay, crs_elapsed_time) AS cov_pop, avg(arr_delay * crs_elapsed_time) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'dep_delay' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(dep_delay) AS mean_b, covar_pop(arr_delay, dep_delay) AS cov_pop, avg(arr_delay * dep_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'distance' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(distance) AS mean_b, covar_pop(arr_delay, distance) AS cov_pop, avg(arr_delay * distance) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'taxi_out' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(taxi_out) AS mean_b, covar_pop(arr_delay, taxi_out) AS cov_pop, avg(arr_delay * taxi_out) AS raw FROM examples WHERE h_split % 10000 < 6000
UNION ALL
SELECT 'arr_delay' AS a, 'arr_delay' AS b, count(*) AS n, avg(arr_delay) AS mean_a, avg(arr_delay) AS mean_b, covar_pop(arr_delay, arr_delay) AS cov_pop, avg(arr_delay * arr_delay) AS raw FROM examples WHERE h_split % 10000 < 6000
