-- The heuristic's magnitude, estimate, flag, risk and band for every reading.
SELECT row_no, unit, cycle, magnitude, predicted_rul, if(125 * exp(-magnitude) <= 30, 1, 0) AS flag,
       0 - 125 * exp(-magnitude) AS risk, $band AS band
FROM (SELECT *, $magnitude AS magnitude, $estimate AS predicted_rul FROM telemetry)
