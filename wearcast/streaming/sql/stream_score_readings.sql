-- Each reading once, with its estimate and band.
SELECT reading_id, unit, cycle, site, remark, predicted_rul, $band AS band FROM $readings
