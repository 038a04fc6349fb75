-- Each engine in service, with its extent and its latest reading's estimate and band.
SELECT unit, count(*) OVER engine AS n_readings, min(cycle) OVER engine AS first_cycle, cycle AS last_cycle,
       reading_id, predicted_rul, $band AS band, 'heuristic' AS scorer
FROM $readings WHERE unit IS NOT NULL AND cycle IS NOT NULL
WINDOW engine AS (PARTITION BY unit)
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, reading_id) = 1
