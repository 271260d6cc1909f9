-- uses: extraction_cohort, current_files
SELECT slide, patient, driver,
       CASE WHEN bag.size_bytes > 0 AND record.file_path IS NULL THEN 'skip'
            WHEN bag.size_bytes > 0 THEN 'clean'
            WHEN record.file_path IS NULL THEN 'tile'
            ELSE 'embed' END AS next_step
FROM extraction_cohort
LEFT JOIN current_files bag ON bag.file_path = 'features/vit_large/' || slide || '.pt'
LEFT JOIN current_files record
     ON record.file_path = 'tfrecords/256px_128um/' || slide || '.tfrecords'
