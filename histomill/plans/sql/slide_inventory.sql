-- uses: listing_lines
SELECT left(barcode, 12) AS patient,
       left(file_name, length(file_name) - 4) AS slide,
       gcs_path,
       source_bucket,
       CASE WHEN contains(gcs_path, patient) THEN substr(gcs_path, strpos(gcs_path, patient), 16)
            ELSE left(barcode, 16) END AS sample_id,
       substr(barcode, 14, 2) AS sample_type_code,
       CASE sample_type_code
           WHEN '01' THEN 'Primary Tumor'
           WHEN '02' THEN 'Recurrent Tumor'
           WHEN '06' THEN 'Metastatic'
           WHEN '11' THEN 'Solid Tissue Normal'
           WHEN '12' THEN 'Buccal Cell Normal'
           WHEN '14' THEN 'Bone Marrow Normal'
           ELSE 'Code-' || sample_type_code END AS sample_type,
       regexp_extract(barcode, '-([A-Z]{2})\d+\.$', 1) AS slide_type
FROM (SELECT DISTINCT gcs_path, source_bucket, file_name, barcode FROM listing_lines WHERE is_slide)
