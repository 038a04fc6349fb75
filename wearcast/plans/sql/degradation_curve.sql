-- Each sensor's exact outer deciles and median at each remaining life.
WITH groups AS (
  SELECT sensor, rul, count(*) AS n_values, list(value ORDER BY value) AS sorted
  FROM $histories UNPIVOT (value FOR sensor IN ($sensors))
  WHERE rul IS NOT NULL AND isfinite(value) GROUP BY sensor, rul
)
SELECT sensor, rul, n_values, sorted[(n_values + 9) // 10] AS p10, sorted[(n_values + 1) // 2] AS median,
       sorted[(9 * n_values + 9) // 10] AS p90
FROM groups
