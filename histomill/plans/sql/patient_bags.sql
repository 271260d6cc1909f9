-- uses: training_cohort, good_vectors
SELECT patient,
       max(driver) AS y_true,
       count(DISTINCT v.slide) AS n_slides,
       count(*) FILTER (v.slide IS NULL) AS n_slides_missing,
       count(v.slide) AS n_tiles
FROM training_cohort c LEFT JOIN good_vectors v ON v.slide = c.slide AND extractor = 'vit_large'
GROUP BY patient
HAVING n_tiles > 0
