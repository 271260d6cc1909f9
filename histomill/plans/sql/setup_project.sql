-- uses: listing_lines
WITH sources AS (
    SELECT e.key AS source_name,
           e.value ->> 'slides' AS slides_dir,
           e.value ->> 'roi' AS roi_dir,
           e.value ->> 'tiles' AS tiles_dir,
           e.value ->> 'tfrecords' AS records_dir
    FROM (SELECT body FROM project_configs WHERE file_path = 'datasets.json'), json_each(body) e
)
SELECT *,
       source_name IN (
           SELECT unnest(body ->> '$.sources[*]')
           FROM project_configs WHERE file_path = 'settings.json'
       ) AS active,
       (SELECT count(DISTINCT gcs_path) FROM listing_lines
        WHERE ends_with(gcs_path, '.svs')
          AND starts_with(gcs_path, rtrim(slides_dir, '/') || '/')) AS n_files
FROM sources
