-- Each labelled row's channels and both targets.
SELECT row_no, unit_number,
       [if(isnan(x), NULL, x) FOR x IN list_value(*COLUMNS('^(operational_setting|sensor_)'))] AS features,
       if(rul <= 30, 1, 0) AS fails_soon, if(rul > 125, 125, rul) AS capped_rul
FROM labelled_telemetry
