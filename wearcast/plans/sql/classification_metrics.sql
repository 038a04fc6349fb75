-- The heuristic as an alarm for failure within 30 cycles.
WITH steps AS (
  SELECT predicted_rul, count(*) FILTER (rul <= 30) AS p, count(*) FILTER (rul > 30) AS n
  FROM $histories WHERE rul IS NOT NULL AND predicted_rul IS NOT NULL GROUP BY predicted_rul
), curve AS (
  SELECT *, sum(p) OVER riskier AS p_so_far, sum(p + n) OVER riskier AS rows_so_far
  FROM steps WINDOW riskier AS (ORDER BY predicted_rul)
)
SELECT coalesce(sum(p) FILTER (predicted_rul <= 30), 0)::BIGINT AS tp,
       coalesce(sum(n) FILTER (predicted_rul <= 30), 0)::BIGINT AS fp,
       coalesce(sum(p) FILTER (predicted_rul > 30), 0)::BIGINT AS fn,
       coalesce(sum(n) FILTER (predicted_rul > 30), 0)::BIGINT AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       sum(n * (p_so_far - p / 2)) / nullif(sum(p) * sum(n), 0) AS roc_auc,
       if(sum(p) * sum(n) > 0, sum(p * p_so_far / rows_so_far) / sum(p), NULL) AS average_precision
FROM curve
