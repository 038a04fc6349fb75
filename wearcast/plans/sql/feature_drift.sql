-- Each site's mean shift and Kolmogorov-Smirnov distance from the training data, per feature.
WITH service AS (
  SELECT site, feature, value FROM $readings UNPIVOT (value FOR feature IN ($features))
  WHERE site IS NOT NULL AND isfinite(value)
), training AS (
  SELECT feature, value FROM telemetry UNPIVOT (value FOR feature IN ($features)) WHERE isfinite(value)
), sites AS (
  SELECT site, feature, count(*) AS n_values, avg(value) AS site_mean FROM service GROUP BY ALL
), scale AS (
  SELECT feature, count(*) AS n_training, avg(value) AS mean, stddev_samp(value) AS deviation FROM training GROUP BY ALL
), steps AS (
  SELECT site, feature, value, count(*) AS own, 0 AS other FROM service GROUP BY ALL
  UNION ALL
  SELECT site, feature, value, 0, count(*) FROM sites JOIN training USING (feature) GROUP BY ALL
), summed AS (
  SELECT site, feature, sum(own) OVER up_to AS own, sum(other) OVER up_to AS other
  FROM steps WINDOW up_to AS (PARTITION BY site, feature ORDER BY value)
)
SELECT site, feature, n_values, (site_mean - mean) / nullif(deviation, 0) AS shift,
       max(abs(own / n_values - other / n_training)) AS ks
FROM summed JOIN sites USING (site, feature) LEFT JOIN scale USING (feature)
GROUP BY ALL
