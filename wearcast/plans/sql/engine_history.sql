-- The requested engines' rows, numbered in cycle order.
SELECT unit, row_number() OVER (PARTITION BY unit ORDER BY cycle NULLS LAST, row_no) AS place,
       row_no, cycle, $features_nan_as_null
FROM telemetry WHERE unit IN (SELECT unit FROM browse_requests)
