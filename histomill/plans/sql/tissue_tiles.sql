-- uses: grey_pixels, otsu_thresholds
SELECT slide, grid_x, grid_y, count(*) FILTER (level <= threshold) / count(*) AS tissue_share
FROM grey_pixels JOIN otsu_thresholds USING (slide)
GROUP BY slide, grid_x, grid_y
HAVING 2 * count(*) FILTER (level <= threshold) >= count(*)
