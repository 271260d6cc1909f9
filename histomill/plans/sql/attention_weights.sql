-- uses: tile_logits
SELECT slide, grid_x, grid_y, logit, weight / sum(weight) OVER (PARTITION BY slide) AS attention
FROM (
    SELECT *, exp(logit - max(logit) OVER (PARTITION BY slide)) AS weight
    FROM tile_logits WHERE model = 'large_a'
)
