-- Valid readings with a time, per sensor and UTC day.
WITH v AS (
  SELECT sensor_id, temperature, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time
  FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400
)
SELECT sensor_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM v WHERE event_time IS NOT NULL
GROUP BY sensor_id, CAST(event_time AS DATE)
