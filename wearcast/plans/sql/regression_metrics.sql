-- The heuristic's errors over all labelled readings.
SELECT count(d) AS n_rows, sqrt(avg(d * d)) AS rmse, avg(abs(d)) AS mae, sum($penalty) AS asymmetric_score
FROM (SELECT predicted_rul - rul AS d FROM $histories)
