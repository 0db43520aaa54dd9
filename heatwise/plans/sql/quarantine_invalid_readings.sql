-- Readings the validity filter drops, each with the first rule it breaks.
SELECT record_id, sensor_id, temperature, "timestamp",
       CASE WHEN temperature IS NULL THEN 'null_temperature'
            WHEN isnan(temperature) THEN 'nan_temperature'
            WHEN temperature <= 0 THEN 'not_above_zero'
            ELSE 'not_below_400' END AS reason
FROM sensor_readings
WHERE NOT coalesce(temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0 AND temperature < 400, false)
