-- uses: training_cohort
WITH patients AS (SELECT patient, max(driver) AS y_true FROM training_cohort GROUP BY patient),
places AS (
    SELECT y_true,
           (row_number() OVER (ORDER BY y_true <> (SELECT arg_min(y_true, patient) FROM patients))
            - 1) % 3 + 1 AS own_fold
    FROM patients
),
sides AS (SELECT fold, unnest(['train', 'val']) AS split_role FROM (VALUES (1), (2), (3)) f(fold))
SELECT fold, split_role,
       count(y_true) AS n_patients,
       count(*) FILTER (y_true = 1) AS n_driver,
       count(*) FILTER (y_true = 0) AS n_wt
FROM sides LEFT JOIN places ON (own_fold = fold) = (split_role = 'val')
GROUP BY fold, split_role
