-- The heuristic's estimate for each scenario, unset features counting as 0.
WITH scored AS (
  SELECT scenario_id,
         round_even(125 * exp(-list_avg([if(NOT isnan(x), abs(x), 0) FOR x IN [$features]])) * 10, 0) / 10
           AS predicted_rul
  FROM scenarios
)
SELECT scenario_id, predicted_rul, $band AS band, 'heuristic' AS scorer FROM scored
