-- Rows loaded, with a parsed time, valid, and valid but not first in their sensor group.
SELECT CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END) IS NOT NULL) AS BIGINT) AS rows_with_time,
       CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400) AS BIGINT) AS rows_valid,
       CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400)
            - (SELECT count(*) FROM (SELECT DISTINCT sensor_id FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400)) AS BIGINT) AS feature_rows
FROM sensor_readings
