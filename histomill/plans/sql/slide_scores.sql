-- uses: good_vectors, attention_weights
SELECT slide,
       count(*) AS n_tiles,
       1 / (1 + exp(sum(attention * (
           list_dot_product(head_w[1], vector) + head_b[1]
           - list_dot_product(head_w[2], vector) - head_b[2]
       )))) AS y_pred1
FROM attention_weights
JOIN good_vectors USING (slide, grid_x, grid_y)
JOIN mil_models USING (extractor)
WHERE model = 'large_a'
GROUP BY slide
