-- Precision, recall and F1 with each distinct estimate as the alarm threshold.
WITH steps AS (
  SELECT predicted_rul AS threshold, count(*) FILTER (rul <= 30) AS p, count(*) FILTER (rul > 30) AS n
  FROM $histories WHERE rul IS NOT NULL AND predicted_rul IS NOT NULL GROUP BY predicted_rul
), curve AS (
  SELECT threshold, (sum(p) OVER riskier)::BIGINT AS tp, (sum(n) OVER riskier)::BIGINT AS fp,
         sum(p) OVER () AS positives, sum(n) OVER () AS negatives
  FROM steps WINDOW riskier AS (ORDER BY threshold)
)
SELECT threshold, tp, fp, tp / (tp + fp) AS ppv, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       2 * tp / (tp + fp + positives) AS f1, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best
FROM curve
