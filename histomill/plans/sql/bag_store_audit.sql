-- uses: good_vectors, current_files, slide_inventory
SELECT *, coalesce(size_bytes > 0, false) AND n_good > 0 AND n_bad = 0 AND in_inventory AS sound
FROM (
    SELECT extractor, slide, size_bytes,
           coalesce(good, 0) AS n_good,
           coalesce(tiles, 0) - coalesce(good, 0) AS n_bad,
           slide IN (SELECT slide FROM slide_inventory) AS in_inventory
    FROM (SELECT extractor, slide, count(DISTINCT (grid_x, grid_y)) AS tiles
          FROM tile_features GROUP BY ALL)
    LEFT JOIN (SELECT extractor, slide, count(*) AS good FROM good_vectors GROUP BY ALL)
         USING (extractor, slide)
    FULL JOIN (
        SELECT split_part(file_path, '/', 2) AS extractor,
               split_part(file_path, '/', 3)[:-4] AS slide,
               size_bytes
        FROM current_files
        WHERE regexp_full_match(file_path, 'features/[^/]+/[^/]+\.pt')
    ) USING (extractor, slide)
)
