-- The unfiltered temperature summary per sensor id as exact text (null is one group).
SELECT sensor_id,
       CAST(count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS BIGINT) AS readings,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
       min(CASE WHEN NOT isnan(temperature) THEN temperature END) AS min_temperature
FROM sensor_readings
GROUP BY sensor_id
