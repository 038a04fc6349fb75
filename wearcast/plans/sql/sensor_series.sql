-- The values of the sensors that requests chose for each engine.
WITH chosen AS (
  SELECT DISTINCT unit, unnest(coalesce(sensors, ['sensor_2', 'sensor_3', 'sensor_4', 'sensor_7'])) AS sensor
  FROM browse_requests
)
SELECT row_no, sensor, unit, cycle, if(isnan(value), NULL, value) AS value
FROM (FROM telemetry UNPIVOT INCLUDE NULLS (value FOR sensor IN ($sensors)))
JOIN chosen USING (unit, sensor)
