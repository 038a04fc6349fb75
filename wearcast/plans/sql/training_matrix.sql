-- The labelled rows with 16 finite features.
SELECT row_no, unit, [$features] AS features, rul FROM $histories WHERE rul IS NOT NULL AND $complete
