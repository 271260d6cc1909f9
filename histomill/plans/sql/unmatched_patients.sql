-- uses: slide_inventory, mutation_reports
SELECT patient,
       count(DISTINCT slide) AS n_slides,
       count(DISTINCT slide) FILTER (sample_type_code = '01') AS n_primary_slides
FROM slide_inventory ANTI JOIN mutation_reports ON patient = patient_id
GROUP BY patient
