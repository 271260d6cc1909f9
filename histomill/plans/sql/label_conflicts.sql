-- uses: mutation_reports
SELECT patient_id AS patient,
       count(*) FILTER (level = 1) AS n_driver_rows,
       count(*) FILTER (level = 2) AS n_other_rows,
       count(*) FILTER (level = 3) AS n_wild_type_rows,
       coalesce(string_agg(DISTINCT cancer_type, ', ' ORDER BY cancer_type), '') AS cancer_types,
       CASE min(level) WHEN 1 THEN 'driver' ELSE 'other' END AS winning_sheet
FROM mutation_reports
WHERE patient_id <> ''
GROUP BY patient_id
HAVING count(DISTINCT level) > 1 OR count(DISTINCT cancer_type) > 1
