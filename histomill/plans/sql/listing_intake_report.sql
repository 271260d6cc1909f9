-- uses: listing_lines, ranked_copies
SELECT source_bucket, n_rows, n_blank, n_wrong_suffix, n_no_barcode,
       n_slide_lines - coalesce(n_superseded + n_kept, 0) AS n_repeated,
       coalesce(n_superseded, 0) AS n_superseded,
       coalesce(n_kept, 0) AS n_kept,
       coalesce(n_patients, 0) AS n_patients
FROM (
    SELECT source_bucket,
           count(*) AS n_rows,
           count(*) FILTER (coalesce(gcs_path, '') = '') AS n_blank,
           count(*) FILTER (gcs_path <> '' AND NOT ends_with(gcs_path, '.svs')) AS n_wrong_suffix,
           count(*) FILTER (ends_with(gcs_path, '.svs') AND NOT is_slide) AS n_no_barcode,
           count(*) FILTER (is_slide) AS n_slide_lines
    FROM listing_lines GROUP BY ALL
) LEFT JOIN (
    SELECT source_bucket,
           count(*) FILTER (NOT is_kept) AS n_superseded,
           count(*) FILTER (is_kept) AS n_kept,
           count(DISTINCT patient) AS n_patients
    FROM ranked_copies GROUP BY ALL
) USING (source_bucket)
