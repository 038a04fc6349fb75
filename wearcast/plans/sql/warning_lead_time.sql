-- How long before each engine's failure its first and its lasting warning came.
WITH cycles AS (
  SELECT unit, max_cycle, cycle, min(predicted_rul) < 30 AS warns FROM $histories WHERE rul IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, bool_and(warns) OVER (PARTITION BY unit ORDER BY cycle DESC) AS lasts FROM cycles
)
SELECT unit, max_cycle AS failure_cycle, count(*) FILTER (warns) AS n_warnings,
       max_cycle - min(cycle) FILTER (warns) AS first_lead,
       max_cycle - min(cycle) FILTER (warns AND lasts) AS lasting_lead
FROM marked GROUP BY unit, max_cycle
