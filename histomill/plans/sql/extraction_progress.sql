-- uses: extraction_cohort, current_files
SELECT extractor, source_bucket,
       count(*) AS n_slides,
       count(*) FILTER (size_bytes > 0) AS n_done,
       count(*) FILTER (size_bytes <= 0) AS n_empty,
       count(*) FILTER (file_path IS NULL) AS n_missing,
       coalesce(sum(size_bytes) FILTER (size_bytes > 0), 0)::BIGINT AS bag_bytes
FROM (SELECT *, unnest((SELECT list(extractor) FROM extractors)) AS extractor
      FROM extraction_cohort)
LEFT JOIN current_files ON file_path = 'features/' || extractor || '/' || slide || '.pt'
GROUP BY extractor, source_bucket
