-- For each engine and cycle, the score of the reading that was received last.
SELECT unit, cycle, reading_id, site, remark, predicted_rul, $band AS band
FROM $readings WHERE unit IS NOT NULL AND cycle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit, cycle ORDER BY received_at DESC, reading_id DESC) = 1
