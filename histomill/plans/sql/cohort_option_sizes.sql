-- uses: extraction_cohort
SELECT include_lusc, dx_only,
       count(slide) AS n_slides,
       count(*) FILTER (driver = 1) AS n_driver_slides,
       count(*) FILTER (driver = 0) AS n_wt_slides,
       count(DISTINCT patient) AS n_patients,
       count(DISTINCT patient) FILTER (driver = 1) AS n_driver_patients,
       n_driver_patients // 3 AS n_drivers_per_fold
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) o(include_lusc, dx_only)
LEFT JOIN extraction_cohort
     ON (include_lusc OR cancer_type = 'LUAD') AND (NOT dx_only OR slide_type = 'DX')
GROUP BY include_lusc, dx_only
