-- Spellings of sensor ids that are equal after trimming spaces and ignoring case.
WITH per_spelling AS (
  SELECT sensor_id, upper(trim(sensor_id)) AS canonical_id, count(*) AS readings
  FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY canonical_id) AS spellings FROM per_spelling
)
SELECT canonical_id, sensor_id, CAST(readings AS BIGINT) AS readings, CAST(spellings AS BIGINT) AS spellings
FROM counted WHERE spellings > 1
