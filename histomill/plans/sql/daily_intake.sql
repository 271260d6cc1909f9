-- uses: listing_lines
SELECT make_timestamp(epoch_us(listed_at))::DATE AS listed_day,
       source_bucket,
       count(*) AS n_lines,
       count(*) FILTER (is_slide) AS n_slide_lines,
       coalesce(sum(size_bytes) FILTER (is_slide), 0)::BIGINT AS slide_bytes
FROM listing_lines
GROUP BY ALL
