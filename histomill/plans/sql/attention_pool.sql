-- uses: scored_bags
SELECT patient, n_tiles, max_attention, pooled
FROM scored_bags
WHERE model = 'large_a' AND y_true >= 0
