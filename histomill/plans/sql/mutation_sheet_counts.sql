-- uses: mutation_reports
SELECT sheet,
       count(level) AS n_rows,
       count(level) FILTER (coalesce(patient_id, '') = '') AS n_without_patient,
       count(DISTINCT patient_id) FILTER (patient_id <> '') AS n_patients,
       count(DISTINCT patient_id) FILTER (patient_id <> '' AND top_level < low) AS n_overruled
FROM (VALUES ('driver', 1, 1), ('other', 2, 2), ('wild_type', 3, 3), ('mutated', 1, 2))
     sheets(sheet, low, high)
LEFT JOIN (SELECT *, min(level) OVER (PARTITION BY patient_id) AS top_level FROM mutation_reports)
     ON level BETWEEN low AND high
GROUP BY sheet
