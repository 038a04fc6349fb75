-- Each site's ten running engines with the lowest latest estimate.
WITH latest AS (
  SELECT * FROM $readings ANTI JOIN failure_reports USING (unit)
  WHERE unit IS NOT NULL AND cycle IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, reading_id) = 1
)
SELECT unit, site, (row_number() OVER (PARTITION BY site ORDER BY predicted_rul, unit))::INT AS place,
       cycle, predicted_rul, $band AS band
FROM latest WHERE predicted_rul IS NOT NULL
QUALIFY place <= 10
