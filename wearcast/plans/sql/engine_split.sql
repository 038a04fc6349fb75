-- Each engine's side of the split.
SELECT unit_number, held_out, n_rows FROM $split
