-- Rolling features over the whole decoded log, per sensor in (time, partition, offset) order.
WITH texts AS (
  SELECT "partition", "offset", "timestamp" AS append_time, "key", "value", try(decode("value")) AS text
  FROM sensor_messages
), valid_json AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS body FROM texts
), checked AS (
  SELECT *, CASE WHEN "value" IS NULL THEN 'null_value'
                 WHEN text IS NULL THEN 'invalid_utf8'
                 WHEN coalesce(json_type(body), '') <> 'OBJECT' THEN 'not_json_object'
            END AS reason
  FROM valid_json
), decoded AS (
  SELECT "partition", "offset", CAST(append_time AS TIMESTAMP) AS append_time, "key", "value",
         CASE WHEN json_type(body, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(body, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_type(body, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.temperature') AS DOUBLE) END AS temperature,
         CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END AS "timestamp",
         CASE WHEN json_type(body, '$.unit') = 'VARCHAR' THEN json_extract_string(body, '$.unit') END AS unit
  FROM checked WHERE reason IS NULL
), readings AS (
  SELECT "partition", "offset", append_time, sensor_id, temperature, "timestamp", unit,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time, "key", "value"
  FROM decoded
), f AS (
  SELECT *,
         lag(temperature) OVER w AS prev_temp,
         avg(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_temp,
         max(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_recent_temp,
         min(temperature) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS min_recent_temp
  FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400
  WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time NULLS FIRST, "partition", "offset")
)
SELECT "partition", "offset", sensor_id, event_time, temperature, prev_temp, temperature - prev_temp AS temp_change,
       moving_avg_temp, max_recent_temp, min_recent_temp
FROM f
