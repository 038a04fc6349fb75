-- Each row's label after its own quarter of the file arrived, and after all of it did.
WITH batched AS (
  SELECT *, 4 * (row_no::HUGEINT - min(row_no) OVER ())
            // (max(row_no::HUGEINT) OVER () - min(row_no) OVER () + 1) AS batch
  FROM $histories
), known AS (
  SELECT *, if(unit IS NULL, NULL, max(cycle) OVER (PARTITION BY unit ORDER BY batch) - cycle) AS life_so_far
  FROM batched
)
SELECT row_no, unit, cycle, batch::INT AS batch, if(life_so_far > 125, 125, life_so_far) AS first_rul, rul
FROM known
