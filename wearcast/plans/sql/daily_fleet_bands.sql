-- For each day with readings, the running engines by the band of their last known reading.
WITH counted AS (
  SELECT * FROM $readings WHERE unit IS NOT NULL AND day IS NOT NULL AND predicted_rul IS NOT NULL
), days AS (
  SELECT DISTINCT day FROM counted
), retired AS (
  SELECT unit, make_timestamp(epoch_us(min(reported_at)))::DATE AS retired_on FROM failure_reports GROUP BY unit
), standing AS (
  SELECT days.day, $band AS band
  FROM days JOIN counted ON counted.day <= days.day LEFT JOIN retired USING (unit)
  WHERE retired_on IS NULL OR days.day < retired_on
  QUALIFY row_number() OVER (PARTITION BY days.day, unit ORDER BY measured_at DESC, reading_id) = 1
)
SELECT day, count(*) FILTER (band = 'maintenance') AS n_maintenance,
       count(*) FILTER (band = 'inspection') AS n_inspection, count(*) FILTER (band = 'healthy') AS n_healthy
FROM days LEFT JOIN standing USING (day) GROUP BY day
