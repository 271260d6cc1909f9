-- uses: tile_grid
SELECT slide,
       sum(copies)::BIGINT AS n_rows,
       count(*) AS n_tiles,
       count(*) FILTER (NOT is_good) AS n_bad,
       coalesce(any_value(grid_size), 0) AS n_expected,
       count(*) FILTER (step_px IS NULL) AS n_off_grid,
       n_expected - count(step_px) FILTER (is_good) AS n_missing
FROM (
    SELECT slide, grid_x, grid_y, count(*) AS copies,
           bool_or((tile_px > 0 AND octet_length(pixels) = 3 * tile_px ** 2) IS TRUE) AS is_good
    FROM slide_tiles GROUP BY ALL
)
LEFT JOIN tile_grid USING (slide, grid_x, grid_y)
LEFT JOIN (SELECT slide, count(*) AS grid_size FROM tile_grid GROUP BY slide) USING (slide)
GROUP BY slide
