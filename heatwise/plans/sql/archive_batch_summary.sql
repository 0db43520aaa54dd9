-- Per archived file with records: records, readings and their statistics, and sensors.
WITH texts AS (
  SELECT path, length, try(decode(content)) AS body FROM archive_files
), forms AS (
  SELECT path, length, body,
         starts_with(ltrim(body), '[') AS is_array,
         list_filter(string_split(replace(body, chr(13), ''), chr(10)), lambda l: trim(l) <> '') AS lines
  FROM texts
), parsed AS (
  SELECT path, length,
         CASE WHEN length = 0 OR body IS NULL THEN NULL
              WHEN is_array THEN
                CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                          AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS VARCHAR[]), lambda o: json_type(o) = 'OBJECT')), true)
                     THEN CAST(json_extract(body, '$[*]') AS VARCHAR[]) END
              WHEN coalesce(list_bool_and(list_transform(lines, lambda o: json_valid(o) AND json_type(o) = 'OBJECT')), true)
                THEN lines
         END AS objects
  FROM forms
), exploded AS (
  SELECT path, unnest(objects) AS obj, unnest(generate_series(1, len(objects))) AS position
  FROM parsed WHERE objects IS NOT NULL AND len(objects) > 0
), records AS (
  SELECT path, CAST(position AS BIGINT) AS position,
         CASE WHEN json_type(obj, '$.record_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.record_id') AS BIGINT) END AS record_id,
         CASE WHEN json_type(obj, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(obj, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_exists(obj, '$.temperature_celsius') THEN CASE WHEN json_type(obj, '$.temperature_celsius') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.temperature_celsius') AS DOUBLE) END ELSE CASE WHEN json_type(obj, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.temperature') AS DOUBLE) END END AS temperature,
         CASE WHEN json_exists(obj, '$.humidity_percent') THEN CASE WHEN json_type(obj, '$.humidity_percent') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.humidity_percent') AS DOUBLE) END ELSE CASE WHEN json_type(obj, '$.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.humidity') AS DOUBLE) END END AS humidity,
         CASE WHEN json_type(obj, '$.pressure_hpa') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.pressure_hpa') AS DOUBLE) END AS pressure_hpa,
         CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS "timestamp",
         CASE WHEN json_type(obj, '$.location') = 'VARCHAR' THEN json_extract_string(obj, '$.location') END AS location,
         CASE WHEN json_type(obj, '$.device_status') = 'VARCHAR' THEN json_extract_string(obj, '$.device_status') END AS device_status
  FROM exploded
)
SELECT path, CAST(count(*) AS BIGINT) AS records,
       CAST(count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS BIGINT) AS readings,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
       min(CASE WHEN NOT isnan(temperature) THEN temperature END) AS min_temperature,
       CAST(count(DISTINCT sensor_id) AS BIGINT) AS sensors
FROM records GROUP BY path
