-- Each engine's first row at its largest cycle.
SELECT unit, cycle, row_no, $features_nan_as_null
FROM telemetry WHERE unit IS NOT NULL AND cycle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, row_no) = 1
