-- Each site's sensors over every seven days that hold a reading.
WITH windowed AS (
  SELECT day - unnest(range(7))::INT AS first_day, site, sensor, value
  FROM $readings UNPIVOT (value FOR sensor IN ($sensors))
  WHERE day IS NOT NULL AND site IS NOT NULL AND isfinite(value)
)
SELECT first_day, site, sensor, count(*) AS n_values, count(*) FILTER (abs(value) > 3) AS n_beyond,
       sqrt(avg(value * value)) AS rms
FROM windowed GROUP BY first_day, site, sensor
