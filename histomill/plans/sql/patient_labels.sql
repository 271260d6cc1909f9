SELECT patient_id AS patient,
       first(cancer_type ORDER BY sheet_row) FILTER (cancer_type IS NOT NULL) AS cancer_type,
       1 AS driver,
       1 AS mutated,
       coalesce(string_agg(DISTINCT protein_change, ', ' ORDER BY protein_change), '')
           AS protein_change,
       coalesce(string_agg(DISTINCT driver_category, ' | ' ORDER BY driver_category), '')
           AS driver_category,
       'Driver' AS mutation_class
FROM driver_mutations
WHERE patient_id <> ''
GROUP BY patient_id
UNION ALL
SELECT patient_id,
       first(cancer_type ORDER BY sheet_row) FILTER (cancer_type IS NOT NULL),
       0,
       1,
       coalesce(string_agg(DISTINCT protein_change, ', ' ORDER BY protein_change), ''),
       '',
       coalesce(string_agg(DISTINCT mutation_class, ', ' ORDER BY mutation_class), '')
FROM other_mutations ANTI JOIN driver_mutations USING (patient_id)
WHERE patient_id <> ''
GROUP BY patient_id
UNION ALL
SELECT DISTINCT patient_id, 'LUAD', 0, 0, '', '', 'WT'
FROM wild_type_patients
ANTI JOIN driver_mutations USING (patient_id)
ANTI JOIN other_mutations USING (patient_id)
WHERE patient_id <> ''
