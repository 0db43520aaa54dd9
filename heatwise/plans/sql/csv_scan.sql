-- Typed readings, one per well-formed data line of every CSV export file.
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
)
SELECT path, line_number, sensor_id, temperature, "timestamp", humidity FROM scanned
