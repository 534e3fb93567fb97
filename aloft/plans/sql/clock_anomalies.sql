WITH cells AS (
  SELECT flight_id, 'dep_time' AS "column", dep_time AS value FROM flight_records
  UNION ALL SELECT flight_id, 'crs_dep_time', crs_dep_time FROM flight_records
  UNION ALL SELECT flight_id, 'arr_time', arr_time FROM flight_records
  UNION ALL SELECT flight_id, 'crs_arr_time', crs_arr_time FROM flight_records
)
SELECT flight_id, "column", value,
       CAST(CASE WHEN value > 99 THEN (value // 100) * 60 + value % 100 ELSE value END AS INTEGER) AS minutes
FROM cells
WHERE value IS NOT NULL AND (value < 0 OR value > 2400 OR value % 100 > 59)
