-- The classes' sizes among the usable training rows, and the weights that balance them.
WITH training AS (
  SELECT if(rul <= 30, 1, 0) AS fails_soon, list_value(*COLUMNS('^(operational_setting|sensor_)')) AS channels
  FROM labelled_telemetry JOIN $split USING (unit_number)
  WHERE NOT held_out AND rul IS NOT NULL
)
SELECT fails_soon, count(*) AS n_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM training WHERE len([x FOR x IN channels IF isfinite(x)]) = len(channels)
GROUP BY fails_soon
