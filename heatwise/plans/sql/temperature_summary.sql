-- Count, mean, maximum and minimum of all temperatures that are numbers, unfiltered.
SELECT CAST(count(temperature) AS BIGINT) AS readings, avg(temperature) AS mean_temperature,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM sensor_readings
WHERE temperature IS NULL OR NOT isnan(temperature)
