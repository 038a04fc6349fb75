-- Each engine's estimate and band at cycle 170, with its extent.
WITH extents AS (
  SELECT unit, count(*) AS n_rows, min(cycle) AS first_cycle, max(cycle) AS last_cycle FROM telemetry GROUP BY unit
)
SELECT unit, row_no, n_rows, first_cycle, last_cycle, predicted_rul, $band AS band
FROM $histories JOIN extents USING (unit) WHERE cycle = 170
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY row_no) = 1
