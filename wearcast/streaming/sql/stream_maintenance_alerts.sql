-- Each engine's first cycle that ends three consecutive low ones.
WITH low AS (
  SELECT unit, cycle, min(predicted_rul) AS predicted_rul FROM $readings
  WHERE unit IS NOT NULL AND cycle IS NOT NULL AND predicted_rul < 30 GROUP BY unit, cycle
), runs AS (
  SELECT * FROM low QUALIFY lag(cycle, 2) OVER (PARTITION BY unit ORDER BY cycle) = cycle - 2
)
SELECT unit, min(cycle) AS alert_cycle, arg_min(predicted_rul, cycle) AS predicted_rul FROM runs GROUP BY unit
