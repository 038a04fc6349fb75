-- Each reading's engine lifetime and capped remaining life.
SELECT row_no, unit, cycle, max_cycle, rul FROM $histories
