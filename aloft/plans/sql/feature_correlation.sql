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
SELECT 'dep_time' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(dep_time) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(dep_time, crs_dep_time) / (stddev_pop(dep_time) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(dep_time, crs_arr_time) / (stddev_pop(dep_time) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(dep_time, crs_elapsed_time) / (stddev_pop(dep_time) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(dep_time, dep_delay) / (stddev_pop(dep_time) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'distance' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(dep_time, distance) / (stddev_pop(dep_time) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(dep_time, taxi_out) / (stddev_pop(dep_time) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_time' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(dep_time) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(dep_time, arr_delay) / (stddev_pop(dep_time) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(crs_dep_time, dep_time) / (stddev_pop(crs_dep_time) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(crs_dep_time, crs_arr_time) / (stddev_pop(crs_dep_time) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(crs_dep_time, crs_elapsed_time) / (stddev_pop(crs_dep_time) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(crs_dep_time, dep_delay) / (stddev_pop(crs_dep_time) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'distance' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(crs_dep_time, distance) / (stddev_pop(crs_dep_time) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(crs_dep_time, taxi_out) / (stddev_pop(crs_dep_time) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_dep_time' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(crs_dep_time) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(crs_dep_time, arr_delay) / (stddev_pop(crs_dep_time) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(crs_arr_time, dep_time) / (stddev_pop(crs_arr_time) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(crs_arr_time, crs_dep_time) / (stddev_pop(crs_arr_time) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(crs_arr_time, crs_elapsed_time) / (stddev_pop(crs_arr_time) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(crs_arr_time, dep_delay) / (stddev_pop(crs_arr_time) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'distance' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(crs_arr_time, distance) / (stddev_pop(crs_arr_time) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(crs_arr_time, taxi_out) / (stddev_pop(crs_arr_time) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_arr_time' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(crs_arr_time) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(crs_arr_time, arr_delay) / (stddev_pop(crs_arr_time) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(crs_elapsed_time, dep_time) / (stddev_pop(crs_elapsed_time) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(crs_elapsed_time, crs_dep_time) / (stddev_pop(crs_elapsed_time) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(crs_elapsed_time, crs_arr_time) / (stddev_pop(crs_elapsed_time) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(crs_elapsed_time, dep_delay) / (stddev_pop(crs_elapsed_time) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'distance' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(crs_elapsed_time, distance) / (stddev_pop(crs_elapsed_time) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(crs_elapsed_time, taxi_out) / (stddev_pop(crs_elapsed_time) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'crs_elapsed_time' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(crs_elapsed_time) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(crs_elapsed_time, arr_delay) / (stddev_pop(crs_elapsed_time) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(dep_delay, dep_time) / (stddev_pop(dep_delay) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(dep_delay, crs_dep_time) / (stddev_pop(dep_delay) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(dep_delay, crs_arr_time) / (stddev_pop(dep_delay) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(dep_delay, crs_elapsed_time) / (stddev_pop(dep_delay) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(dep_delay) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'distance' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(dep_delay, distance) / (stddev_pop(dep_delay) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(dep_delay, taxi_out) / (stddev_pop(dep_delay) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'dep_delay' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(dep_delay) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(dep_delay, arr_delay) / (stddev_pop(dep_delay) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(distance, dep_time) / (stddev_pop(distance) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(distance, crs_dep_time) / (stddev_pop(distance) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(distance, crs_arr_time) / (stddev_pop(distance) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(distance, crs_elapsed_time) / (stddev_pop(distance) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(distance, dep_delay) / (stddev_pop(distance) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'distance' AS b, CASE WHEN stddev_pop(distance) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(distance, taxi_out) / (stddev_pop(distance) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'distance' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(distance) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(distance, arr_delay) / (stddev_pop(distance) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(taxi_out, dep_time) / (stddev_pop(taxi_out) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(taxi_out, crs_dep_time) / (stddev_pop(taxi_out) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(taxi_out, crs_arr_time) / (stddev_pop(taxi_out) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(taxi_out, crs_elapsed_time) / (stddev_pop(taxi_out) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(taxi_out, dep_delay) / (stddev_pop(taxi_out) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'distance' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(taxi_out, distance) / (stddev_pop(taxi_out) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(taxi_out) > 0 THEN 1.0 END AS correlation FROM examples
UNION ALL
SELECT 'taxi_out' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(taxi_out) > 0 AND stddev_pop(arr_delay) > 0 THEN covar_pop(taxi_out, arr_delay) / (stddev_pop(taxi_out) * stddev_pop(arr_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'dep_time' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(dep_time) > 0 THEN covar_pop(arr_delay, dep_time) / (stddev_pop(arr_delay) * stddev_pop(dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'crs_dep_time' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(crs_dep_time) > 0 THEN covar_pop(arr_delay, crs_dep_time) / (stddev_pop(arr_delay) * stddev_pop(crs_dep_time)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'crs_arr_time' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(crs_arr_time) > 0 THEN covar_pop(arr_delay, crs_arr_time) / (stddev_pop(arr_delay) * stddev_pop(crs_arr_time)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'crs_elapsed_time' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(crs_elapsed_time) > 0 THEN covar_pop(arr_delay, crs_elapsed_time) / (stddev_pop(arr_delay) * stddev_pop(crs_elapsed_time)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'dep_delay' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(dep_delay) > 0 THEN covar_pop(arr_delay, dep_delay) / (stddev_pop(arr_delay) * stddev_pop(dep_delay)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'distance' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(distance) > 0 THEN covar_pop(arr_delay, distance) / (stddev_pop(arr_delay) * stddev_pop(distance)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'taxi_out' AS b, CASE WHEN stddev_pop(arr_delay) > 0 AND stddev_pop(taxi_out) > 0 THEN covar_pop(arr_delay, taxi_out) / (stddev_pop(arr_delay) * stddev_pop(taxi_out)) END AS correlation FROM examples
UNION ALL
SELECT 'arr_delay' AS a, 'arr_delay' AS b, CASE WHEN stddev_pop(arr_delay) > 0 THEN 1.0 END AS correlation FROM examples
