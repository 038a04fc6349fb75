-- Per engine: incomplete rows, and repeated, conflicting and lost cycles.
WITH engines AS (
  SELECT unit, count(*) AS n_rows, count(*) FILTER (cycle IS NULL) AS n_no_cycle,
         count(*) FILTER (NOT $complete) AS n_incomplete
  FROM telemetry WHERE unit IS NOT NULL GROUP BY unit
), versions AS (
  SELECT unit, cycle, $features_nan_as_null, count(*) AS n_copies
  FROM telemetry WHERE cycle IS NOT NULL GROUP BY ALL
), cycles AS (
  SELECT unit, sum(n_copies) AS n_copies, count(*) AS n_versions,
         cycle - lag(cycle) OVER (PARTITION BY unit ORDER BY cycle) - 1 AS gap
  FROM versions GROUP BY unit, cycle
)
SELECT unit, n_rows, n_no_cycle, n_incomplete,
       count(*) FILTER (n_copies > 1) AS n_repeated, count(*) FILTER (n_versions > 1) AS n_conflicting,
       coalesce(sum(gap), 0)::BIGINT AS n_lost, coalesce(max(gap), 0) AS longest_gap
FROM engines LEFT JOIN cycles USING (unit)
GROUP BY ALL
