-- Feature rows with all five model features: every valid reading but its sensor's first.
WITH v AS (
  SELECT record_id, sensor_id, "timestamp", CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time, temperature, humidity
  FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400
), f AS (
  SELECT *,
         lag(temperature) OVER w AS prev_temp,
         avg(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_temp,
         max(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_recent_temp,
         min(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS min_recent_temp
  FROM v
  WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time NULLS FIRST, record_id, temperature)
)
SELECT record_id, sensor_id, event_time, temperature, temperature - prev_temp AS temp_change,
       moving_avg_temp, max_recent_temp, min_recent_temp
FROM f WHERE prev_temp IS NOT NULL
