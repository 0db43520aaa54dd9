-- Every reading as a topic message: the sensor id as key and the reading as UTF-8 JSON.
SELECT 'temp-data' AS topic, encode(sensor_id) AS "key",
       encode('{"sensor_id": ' || coalesce(CAST(to_json(sensor_id) AS VARCHAR), 'null')
              || ', "temperature": ' || CASE WHEN temperature IS NULL THEN 'null'
                                           WHEN isnan(temperature) THEN 'NaN'
                                           ELSE CAST(temperature AS VARCHAR) END
              || ', "timestamp": ' || coalesce(CAST(to_json("timestamp") AS VARCHAR), 'null')
              || ', "unit": "Celsius"}') AS "value"
FROM sensor_readings
