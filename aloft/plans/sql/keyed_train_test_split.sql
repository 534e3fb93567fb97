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
SELECT flight_id, h_split % 10000 < 6000 AS is_train,
       CAST(CASE WHEN h_split % 10000 < 6000 THEN h_fold % 3 END AS INTEGER) AS fold
FROM examples
