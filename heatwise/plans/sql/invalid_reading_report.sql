-- Readings and distinct sensors per validity problem, plus unparsed times.
WITH tagged AS (
  SELECT sensor_id,
         CASE WHEN temperature IS NULL THEN 'null_temperature'
              WHEN isnan(temperature) THEN 'nan_temperature'
              WHEN temperature <= 0 THEN 'not_above_zero'
              WHEN temperature >= 400 THEN 'not_below_400' END AS reason,
         (CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END) IS NULL AS unparsed
  FROM sensor_readings
), reasons AS (
  SELECT sensor_id, reason FROM tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT sensor_id, 'unparsed_time' FROM tagged WHERE unparsed
), names(reason) AS (
  VALUES ('null_temperature'), ('nan_temperature'), ('not_above_zero'), ('not_below_400'), ('unparsed_time')
)
SELECT n.reason, CAST(count(r.reason) AS BIGINT) AS readings, CAST(count(DISTINCT r.sensor_id) AS BIGINT) AS sensors
FROM names n LEFT JOIN reasons r ON r.reason = n.reason
GROUP BY n.reason
