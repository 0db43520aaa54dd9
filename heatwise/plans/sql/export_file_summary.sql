-- Per export file: lines, rows, rejected lines, valid rows, sensors and time range.
WITH texts AS (
  SELECT path, CASE WHEN starts_with(decode(content), chr(65279)) THEN substr(decode(content), 2)
                    ELSE decode(content) END AS body
  FROM export_files
), split AS (
  SELECT path, string_split(body, chr(10)) AS lines FROM texts
), layout AS (
  SELECT path, lines, regexp_replace(lines[1], '\r$', '') AS header,
         list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS hfields
  FROM split
), numbered AS (
  SELECT path, header, hfields, unnest(lines) AS raw, unnest(generate_series(1, len(lines))) AS line_number
  FROM layout
), classified AS (
  SELECT path, CAST(line_number AS BIGINT) AS line_number, regexp_replace(raw, '\r$', '') AS line, header, hfields,
         string_split(regexp_replace(raw, '\r$', ''), ',') AS fields
  FROM numbered WHERE line_number >= 2 AND regexp_replace(raw, '\r$', '') <> ''
), tagged AS (
  SELECT *, CASE WHEN line = header THEN 'header_repeat'
                 WHEN len(fields) <> len(hfields) THEN 'field_count' END AS reason
  FROM classified
), scanned AS (
  SELECT path, line_number,
         regexp_replace(fields[list_position(hfields, 'sensor_id')], '^"(.*)"$', '\1') AS sensor_id,
         TRY_CAST(regexp_replace(fields[list_position(hfields, 'temperature')], '^"(.*)"$', '\1') AS DOUBLE) AS temperature,
         regexp_replace(fields[list_position(hfields, 'timestamp')], '^"(.*)"$', '\1') AS "timestamp",
         TRY_CAST(regexp_replace(fields[list_position(hfields, 'humidity')], '^"(.*)"$', '\1') AS DOUBLE) AS humidity
  FROM tagged WHERE reason IS NULL
), timed AS (
  SELECT path, sensor_id, temperature, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract("timestamp", '\.(\d{1,6})', 1), 6, '0') AS BIGINT), 0))
           - to_minutes(CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr("timestamp", -5, 2) AS INT) * 60 + CAST(substr("timestamp", -2, 2) AS INT))
                             ELSE 0 END)
 END AS event_time FROM scanned
), rowstats AS (
  SELECT path, count(*) AS rows,
         count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400) AS valid,
         count(DISTINCT sensor_id) AS sensors, min(event_time) AS first_event_time,
         max(event_time) AS last_event_time
  FROM timed GROUP BY path
), linestats AS (
  SELECT path, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM tagged GROUP BY path
)
SELECT e.path, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(l.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(r.valid, 0) AS BIGINT) AS valid,
       CAST(coalesce(r.sensors, 0) AS BIGINT) AS sensors, r.first_event_time, r.last_event_time
FROM export_files e LEFT JOIN linestats l ON l.path = e.path LEFT JOIN rowstats r ON r.path = e.path
