-- uses: ranked_copies, patient_labels
SELECT s.* EXCLUDE (is_kept),
       CASE WHEN l.patient IS NULL THEN 'Unknown' ELSE cancer_type END AS cancer_type,
       coalesce(driver, -1) AS driver,
       coalesce(mutated, -1) AS mutated,
       coalesce(protein_change, '') AS protein_change,
       coalesce(driver_category, '') AS driver_category,
       coalesce(mutation_class, 'Unknown') AS mutation_class
FROM ranked_copies s LEFT JOIN patient_labels l ON s.patient = l.patient
WHERE is_kept
