-- The correlation of each two of the features and the label, over the rows where both are finite.
WITH pairs AS (
  SELECT a, unnest(range(a + 1, 18)) AS b, string_split('$features, rul', ', ') AS names FROM range(1, 18) t(a)
), paired AS (
  SELECT names[a] AS name_a, names[b] AS name_b, cells[a] AS x, cells[b] AS y
  FROM pairs LEFT JOIN (SELECT [$features, rul] AS cells FROM $histories) ON isfinite(cells[a]) AND isfinite(cells[b])
)
SELECT name_a, name_b, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired GROUP BY name_a, name_b
