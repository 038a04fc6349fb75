-- Each engine's runs of cycles in one band.
WITH cycles AS (
  SELECT unit, cycle, predicted_rul, $band AS band FROM $histories WHERE rul IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit, cycle ORDER BY row_no) = 1
), marked AS (
  SELECT *, band IS DISTINCT FROM lag(band) OVER (PARTITION BY unit ORDER BY cycle) AS opens
  FROM cycles WHERE band IS NOT NULL
), numbered AS (
  SELECT *, (sum(opens::INT) OVER (PARTITION BY unit ORDER BY cycle))::BIGINT AS episode FROM marked
)
SELECT unit, episode, band, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS n_cycles,
       min(predicted_rul) AS lowest_rul
FROM numbered GROUP BY unit, episode, band
