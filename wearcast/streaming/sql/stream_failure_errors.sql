-- The estimates made in the 720 hours before each failure report, with their true life and penalty.
WITH matches AS (
  SELECT report_id, reading_id, unit, least(failure_cycle - cycle, 125) AS rul, predicted_rul, predicted_rul - rul AS d
  FROM failure_reports JOIN $readings USING (unit)
  WHERE cycle <= failure_cycle AND predicted_rul IS NOT NULL
    AND measured_at BETWEEN reported_at - INTERVAL 720 HOURS AND reported_at
)
SELECT report_id, reading_id, unit, rul, predicted_rul, $penalty AS penalty FROM matches
