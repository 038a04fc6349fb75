-- Each raw reading as z-scores over its columns' finite values, with the estimate and band.
WITH z_scores AS (
  SELECT row_no, feature,
         coalesce((value - avg(value) OVER whole) / nullif(stddev_samp(value) OVER whole, 0), 0) AS z_score
  FROM raw_readings UNPIVOT (value FOR feature IN ($features))
  WHERE isfinite(value)
  WINDOW whole AS (PARTITION BY feature)
), scored AS (
  SELECT row_no, unit, cycle, $features, $estimate AS predicted_rul
  FROM (SELECT row_no, unit, cycle FROM raw_readings)
  LEFT JOIN (FROM z_scores PIVOT (max(z_score) FOR feature IN ($features))) USING (row_no)
)
SELECT *, $band AS band FROM scored
