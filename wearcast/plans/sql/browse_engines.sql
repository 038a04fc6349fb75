-- Each request's reading, by default the engine's last, with the engine's extent and the estimate.
WITH extents AS (
  SELECT unit, count(*) AS n_rows, min(cycle) AS first_cycle, max(cycle) AS last_cycle FROM telemetry GROUP BY unit
)
SELECT request_id, h.unit, h.cycle, row_no, n_rows, first_cycle, last_cycle, predicted_rul, 'heuristic' AS scorer
FROM browse_requests r
JOIN extents e ON e.unit = r.unit
JOIN $histories h ON h.unit = r.unit AND h.cycle = coalesce(r.cycle, last_cycle)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_no) = 1
