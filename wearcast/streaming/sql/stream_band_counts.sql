-- Readings per day, site and band.
SELECT day, site, count(*) FILTER ($band = 'maintenance') AS n_maintenance,
       count(*) FILTER ($band = 'inspection') AS n_inspection, count(*) FILTER ($band = 'healthy') AS n_healthy,
       count(*) FILTER (predicted_rul IS NULL) AS n_unscored
FROM $readings WHERE day IS NOT NULL AND site IS NOT NULL GROUP BY day, site
