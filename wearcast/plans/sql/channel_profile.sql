-- Each channel's counts, range, mean and deviation.
WITH cells AS (
  SELECT channel, if(isfinite(cell), cell, NULL) AS value
  FROM telemetry UNPIVOT INCLUDE NULLS (cell FOR channel IN (COLUMNS('^(op_setting|sensor)_')))
)
SELECT channel, count(value) AS n_values, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
       min(value) AS lowest, max(value) AS highest, avg(value) AS mean, stddev_samp(value) AS deviation,
       NOT list_contains(string_split('$features', ', '), channel) AS dropped
FROM cells GROUP BY channel
