-- uses: current_files
SELECT slide, bag_bytes, record_bytes,
       coalesce(bag_bytes > 0, false) AS is_done,
       is_done AND record_bytes IS NOT NULL AS can_clean
FROM (
    SELECT regexp_extract(file_path, '^features/vit_large/([^/]+)\.pt$', 1) AS slide,
           size_bytes AS bag_bytes
    FROM current_files WHERE slide <> ''
) FULL JOIN (
    SELECT regexp_extract(file_path, '^tfrecords/256px_128um/([^/]+)\.tfrecords$', 1) AS slide,
           size_bytes AS record_bytes
    FROM current_files WHERE slide <> ''
) USING (slide)
