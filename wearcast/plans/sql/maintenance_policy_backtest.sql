-- The outcome of removing engines at a fixed age or below an estimate.
WITH policies AS (
  SELECT 'fixed' AS policy, unnest([125, 150, 175, 200]) AS setting
  UNION ALL SELECT 'predictive', unnest([20, 30, 40, 60])
), plans AS (
  SELECT policy, setting, unit, max(cycle) AS life,
         if(policy = 'fixed', setting, min(cycle) FILTER (predicted_rul < setting)) AS removal
  FROM policies LEFT JOIN $histories ON rul IS NOT NULL
  GROUP BY policy, setting, unit
)
SELECT policy, setting, count(*) FILTER (removal < life) AS n_removed, count(unit) - n_removed AS n_failed,
       coalesce(sum(if(removal < life, removal, life)), 0)::BIGINT AS cycles_flown,
       coalesce(sum(life - removal) FILTER (removal < life), 0)::BIGINT AS cycles_wasted
FROM plans GROUP BY policy, setting
