-- The requests that match no reading, with the reason.
SELECT request_id, unit, cycle,
       if(unit IN (SELECT unit FROM telemetry), 'cycle_not_recorded', 'unknown_engine') AS reason
FROM browse_requests r
WHERE NOT EXISTS (FROM telemetry t WHERE t.unit = r.unit AND t.cycle = coalesce(r.cycle, t.cycle))
