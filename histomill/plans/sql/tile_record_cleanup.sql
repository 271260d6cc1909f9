-- uses: extraction_cohort, current_files
SELECT slide,
       record.file_path AS record_path,
       record.size_bytes AS freed_bytes,
       bag.size_bytes AS bag_bytes
FROM extraction_cohort
JOIN current_files bag ON bag.file_path = 'features/vit_large/' || slide || '.pt'
JOIN current_files record ON record.file_path = 'tfrecords/256px_128um/' || slide || '.tfrecords'
WHERE bag.size_bytes > 0
