-- uses: slide_inventory
SELECT *,
       row_number() OVER (
           PARTITION BY slide
           ORDER BY list_position(['lung_main', 'mutant_scans', 'exon_cases'], source_bucket)
                    NULLS LAST, gcs_path, source_bucket
       ) = 1 AS is_kept
FROM slide_inventory
