-- uses: bag_attention
SELECT patient,
       row_number() OVER (PARTITION BY patient ORDER BY logit DESC, slide, grid_y, grid_x)::INT
           AS tile_rank,
       slide, grid_x, grid_y, attention
FROM bag_attention
WHERE model = 'large_a' AND driver >= 0
QUALIFY tile_rank <= 8
