-- The heuristic's errors per engine, and each engine's share of the penalty.
SELECT unit, count(*) AS n_rows, count(*) FILTER (d > 0) AS n_late, sqrt(avg(d * d)) AS rmse,
       sum($penalty) AS asymmetric_score, sum($penalty) / nullif(sum(sum($penalty)) OVER (), 0) AS score_share
FROM (SELECT unit, predicted_rul - rul AS d FROM $histories)
WHERE d IS NOT NULL GROUP BY unit
