-- uses: scored_bags
SELECT patient, nullif(y_true, -1) AS y_true, n_tiles, max_attention, y_pred1, pooled
FROM scored_bags
WHERE model = 'large_a'
