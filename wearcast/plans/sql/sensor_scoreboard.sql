-- ROC-AUC and average precision of each channel alone, rising and falling.
WITH risks AS (
  SELECT feature, unnest(['rising', 'falling']) AS direction, unnest([value, -value]) AS risk,
         if(isfinite(value), rul <= 30, NULL) AS positive
  FROM labelled_telemetry UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(operational_setting|sensor_)')))
), steps AS (
  SELECT feature, direction, risk, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
  FROM risks GROUP BY ALL
), curve AS (
  SELECT *, sum(p) OVER riskier AS p_so_far, sum(p + n) OVER riskier AS rows_so_far
  FROM steps WINDOW riskier AS (PARTITION BY feature, direction ORDER BY risk DESC)
)
SELECT feature, direction, sum(p + n)::BIGINT AS n_rows,
       sum(n * (p_so_far - p / 2)) / nullif(sum(p) * sum(n), 0) AS roc_auc,
       if(sum(p) * sum(n) > 0, sum(p * p_so_far / nullif(rows_so_far, 0)) / sum(p), NULL) AS average_precision
FROM curve GROUP BY feature, direction
