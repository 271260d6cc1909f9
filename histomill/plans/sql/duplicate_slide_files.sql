-- uses: listing_lines, ranked_copies
SELECT c.gcs_path, c.source_bucket, slide,
       (SELECT max(size_bytes) FROM listing_lines l
        WHERE l.gcs_path = c.gcs_path AND l.source_bucket = c.source_bucket) AS size_bytes,
       k.gcs_path AS kept_path,
       k.source_bucket AS kept_bucket
FROM ranked_copies c JOIN ranked_copies k USING (slide)
WHERE k.is_kept AND NOT c.is_kept
