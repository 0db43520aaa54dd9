-- Readings of all four sources in one canonical shape, tagged with their source.
WITH m_texts AS (
  SELECT "partition", "offset", "timestamp" AS append_time, "key", "value", try(decode("value")) AS text
  FROM sensor_messages
), m_valid_json AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS body FROM m_texts
), m_checked AS (
  SELECT *, CASE WHEN "value" IS NULL THEN 'null_value'
                 WHEN text IS NULL THEN 'invalid_utf8'
                 WHEN coalesce(json_type(body), '') <> 'OBJECT' THEN 'not_json_object'
            END AS reason
  FROM m_valid_json
), m_decoded AS (
  SELECT "partition", "offset", CAST(append_time AS TIMESTAMP) AS append_time, "key", "value",
         CASE WHEN json_type(body, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(body, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_type(body, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.temperature') AS DOUBLE) END AS temperature,
         CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END AS "timestamp",
         CASE WHEN json_type(body, '$.unit') = 'VARCHAR' THEN json_extract_string(body, '$.unit') END AS unit
  FROM m_checked WHERE reason IS NULL
), m_readings AS (
  SELECT "partition", "offset", append_time, sensor_id, temperature, "timestamp", unit,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time, "key", "value"
  FROM m_decoded
)
, a_texts AS (
  SELECT path, length, try(decode(content)) AS body FROM archive_files
), a_forms AS (
  SELECT path, length, body,
         starts_with(ltrim(body), '[') AS is_array,
         list_filter(string_split(replace(body, chr(13), ''), chr(10)), lambda l: trim(l) <> '') AS lines
  FROM a_texts
), a_parsed AS (
  SELECT path, length,
         CASE WHEN length = 0 OR body IS NULL THEN NULL
              WHEN is_array THEN
                CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                          AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS VARCHAR[]), lambda o: json_type(o) = 'OBJECT')), true)
                     THEN CAST(json_extract(body, '$[*]') AS VARCHAR[]) END
              WHEN coalesce(list_bool_and(list_transform(lines, lambda o: json_valid(o) AND json_type(o) = 'OBJECT')), true)
                THEN lines
         END AS objects
  FROM a_forms
), a_exploded AS (
  SELECT path, unnest(objects) AS obj, unnest(generate_series(1, len(objects))) AS position
  FROM a_parsed WHERE objects IS NOT NULL AND len(objects) > 0
), a_records AS (
  SELECT path, CAST(position AS BIGINT) AS position,
         CASE WHEN json_type(obj, '$.record_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.record_id') AS BIGINT) END AS record_id,
         CASE WHEN json_type(obj, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(obj, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_exists(obj, '$.temperature_celsius') THEN CASE WHEN json_type(obj, '$.temperature_celsius') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.temperature_celsius') AS DOUBLE) END ELSE CASE WHEN json_type(obj, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.temperature') AS DOUBLE) END END AS temperature,
         CASE WHEN json_exists(obj, '$.humidity_percent') THEN CASE WHEN json_type(obj, '$.humidity_percent') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.humidity_percent') AS DOUBLE) END ELSE CASE WHEN json_type(obj, '$.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.humidity') AS DOUBLE) END END AS humidity,
         CASE WHEN json_type(obj, '$.pressure_hpa') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.pressure_hpa') AS DOUBLE) END AS pressure_hpa,
         CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS "timestamp",
         CASE WHEN json_type(obj, '$.location') = 'VARCHAR' THEN json_extract_string(obj, '$.location') END AS location,
         CASE WHEN json_type(obj, '$.device_status') = 'VARCHAR' THEN json_extract_string(obj, '$.device_status') END AS device_status
  FROM a_exploded
)
, e_texts AS (
  SELECT path, CASE WHEN starts_with(decode(content), chr(65279)) THEN substr(decode(content), 2)
                    ELSE decode(content) END AS body
  FROM export_files
), e_split AS (
  SELECT path, string_split(body, chr(10)) AS lines FROM e_texts
), e_layout AS (
  SELECT path, lines, regexp_replace(lines[1], '\r$', '') AS header,
         list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS hfields
  FROM e_split
), e_numbered AS (
  SELECT path, header, hfields, unnest(lines) AS raw, unnest(generate_series(1, len(lines))) AS line_number
  FROM e_layout
), e_classified AS (
  SELECT path, CAST(line_number AS BIGINT) AS line_number, regexp_replace(raw, '\r$', '') AS line, header, hfields,
         string_split(regexp_replace(raw, '\r$', ''), ',') AS fields
  FROM e_numbered WHERE line_number >= 2 AND regexp_replace(raw, '\r$', '') <> ''
), e_tagged AS (
  SELECT *, CASE WHEN line = header THEN 'header_repeat'
                 WHEN len(fields) <> len(hfields) THEN 'field_count' END AS reason
  FROM e_classified
), e_scanned AS (
  SELECT path, line_number,
         regexp_replace(fields[list_position(hfields, 'sensor_id')], '^"(.*)"$', '\1') AS sensor_id,
         TRY_CAST(regexp_replace(fields[list_position(hfields, 'temperature')], '^"(.*)"$', '\1') AS DOUBLE) AS temperature,
         regexp_replace(fields[list_position(hfields, 'timestamp')], '^"(.*)"$', '\1') AS "timestamp",
         TRY_CAST(regexp_replace(fields[list_position(hfields, 'humidity')], '^"(.*)"$', '\1') AS DOUBLE) AS humidity
  FROM e_tagged WHERE reason IS NULL
)
, unioned AS (
  SELECT 'readings' AS source, CAST(record_id AS VARCHAR) AS source_ref, record_id AS reading_id, sensor_id, "timestamp",
         temperature, humidity, CAST(NULL AS DOUBLE) AS pressure_hpa, unit, CAST(NULL AS VARCHAR) AS location,
         CAST(NULL AS VARCHAR) AS device_status
  FROM sensor_readings
  UNION ALL
  SELECT 'messages', CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR), NULL, sensor_id, "timestamp",
         temperature, NULL, NULL, unit, NULL, NULL
  FROM m_readings
  UNION ALL
  SELECT 'archive', path || '#' || CAST(position AS VARCHAR), record_id, sensor_id, "timestamp", temperature, humidity,
         pressure_hpa, NULL, location, device_status
  FROM a_records
  UNION ALL
  SELECT 'exports', path || '#' || CAST(line_number AS VARCHAR), NULL, sensor_id, "timestamp", temperature, humidity,
         NULL, NULL, NULL, NULL
  FROM e_scanned
)
SELECT source, source_ref, reading_id, sensor_id, "timestamp",
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time,
       temperature, humidity, pressure_hpa, unit, location, device_status
FROM unioned
