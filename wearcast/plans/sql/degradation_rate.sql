-- The least-squares line of magnitude over each engine's last 30 cycles.
WITH cycles AS (
  SELECT unit, cycle, list_avg([abs(x) FOR x IN [$features] IF isfinite(x)]) AS magnitude
  FROM service_readings WHERE unit IS NOT NULL AND cycle IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit, cycle ORDER BY reading_id) = 1
), recent AS (
  SELECT *, max(cycle) OVER (PARTITION BY unit) AS last_cycle FROM cycles WHERE magnitude IS NOT NULL
  QUALIFY cycle > last_cycle - 30
)
SELECT unit, last_cycle, count(*) AS n_cycles,
       if(count(*) > 1, regr_slope(magnitude, cycle - last_cycle), NULL) AS slope,
       if(count(*) > 1, regr_intercept(magnitude, cycle - last_cycle), NULL) AS level
FROM recent GROUP BY unit, last_cycle
