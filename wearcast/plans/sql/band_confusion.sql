-- Readings by their true band and the band that the heuristic shows.
WITH pairs AS (
  SELECT true_band, unnest(['maintenance', 'inspection', 'healthy']) AS predicted_band
  FROM (SELECT unnest(['maintenance', 'inspection', 'healthy']) AS true_band)
), banded AS (
  SELECT row_no, $band AS predicted_band,
         CASE WHEN rul < 30 THEN 'maintenance' WHEN rul < 60 THEN 'inspection' WHEN rul >= 60 THEN 'healthy' END
           AS true_band
  FROM $histories
)
SELECT true_band, predicted_band, count(row_no) AS n_rows,
       count(row_no) / nullif(sum(count(row_no)) OVER (PARTITION BY true_band), 0) AS share
FROM pairs LEFT JOIN banded USING (true_band, predicted_band) GROUP BY true_band, predicted_band
