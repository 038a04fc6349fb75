-- The engines in ascending order, with their extent.
SELECT unit, row_number() OVER (ORDER BY unit) AS place, count(*) AS n_rows,
       min(cycle) AS first_cycle, max(cycle) AS last_cycle
FROM telemetry WHERE unit IS NOT NULL GROUP BY unit
