SELECT 1 AS level, patient_id, cancer_type FROM driver_mutations
UNION ALL SELECT 2, patient_id, cancer_type FROM other_mutations
UNION ALL SELECT 3, patient_id, NULL FROM wild_type_patients
