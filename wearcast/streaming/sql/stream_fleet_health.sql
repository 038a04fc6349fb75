-- Each engine's latest estimate, and the mean over its five largest cycles.
WITH cycles AS (
  SELECT * FROM $readings WHERE unit IS NOT NULL AND cycle IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit, cycle ORDER BY reading_id) = 1
)
SELECT unit, cycle AS last_cycle, reading_id, predicted_rul, $band AS band,
       avg(predicted_rul) OVER (PARTITION BY unit ORDER BY cycle ROWS 4 PRECEDING) AS recent_rul
FROM cycles QUALIFY cycle = max(cycle) OVER (PARTITION BY unit)
