-- uses: training_cohort
SELECT y_true,
       count(*) AS n_patients,
       sum(slides)::BIGINT AS n_slides,
       sum(count(*)) OVER () / (2 * count(*)) AS class_weight
FROM (SELECT max(driver) AS y_true, count(*) AS slides FROM training_cohort GROUP BY patient)
GROUP BY y_true
